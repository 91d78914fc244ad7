"""Subscriber reports: per-user activity and monthly growth and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import RUN_DATE
from bannerlake.functions import measures
from bannerlake.operators.activity import ACTIVITY_COUNTS, build_activity_events
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.plans.staging import to_stored_schema, overwrite_table
from bannerlake.plans.users import ACTIVITY_SUMMARY
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.tables import PROCESSING_DATE


def user_activity_summary(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Write and return one row per user with profile, activity counts, top placement, first install and last seen time."""
    loaded = Loaded(spark, source)
    placement = F.col("placement")
    agg_exprs = [
        *measures.totals(*ACTIVITY_COUNTS),
        F.min("first_install").alias("first_install"),
        F.max("last_seen").alias("last_seen"),
    ]
    top_placement = F.min(
        F.when(placement.isNotNull(), F.struct(-F.col("impressions"), placement))
    )["placement"]
    summary = (
        build_activity_events(
            loaded.impressions("placement"), loaded.installs(), loaded.actions()
        )
        .withColumnsRenamed({"install_timestamp": "first_install", "time": "last_seen"})
        .groupBy("user_id", "placement")
        .agg(*agg_exprs)
        .groupBy("user_id")
        .agg(*agg_exprs, top_placement.alias("top_placement"))
        .join(
            loaded.profiles().withColumn("has_profile", F.lit(True)), "user_id", "full"
        )
        .fillna({"has_profile": False, **dict.fromkeys(ACTIVITY_COUNTS, 0)})
    )
    store = store or CatalogStore.empty(spark)
    overwrite_table(
        store, ACTIVITY_SUMMARY, to_stored_schema(summary, ACTIVITY_SUMMARY, run_date)
    )
    return store.read(ACTIVITY_SUMMARY).drop(PROCESSING_DATE)


def subscriber_base_monthly(spark: SparkSession, source: Source) -> DataFrame:
    """Return new, churned and active subscribers and the churn rate per tariff, for each month with a change."""
    start = F.col("date_create")
    end = F.col("date_end")
    change = F.col("change")
    net_adds = F.col("gained") - F.col("lost")
    return (
        Loaded(spark, source)
        .profiles()
        .filter(start.isNotNull() & (end.isNull() | (end >= start)))
        .unpivot("tariff", ["date_create", "date_end"], "change", "day")
        .filter(F.col("day").isNotNull())
        .groupBy("tariff", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.count_if(change == "date_create").alias("gained"),
            F.count_if(change == "date_end").alias("lost"),
        )
        .withColumn(
            "active_at_end",
            F.sum(net_adds).over(Window.partitionBy("tariff").orderBy("month_start")),
        )
        .withColumn("active_at_start", F.col("active_at_end") - net_adds)
        .withColumn("churn_rate", F.try_divide("lost", "active_at_start"))
        .select(
            "tariff",
            "month_start",
            "active_at_start",
            "gained",
            "lost",
            "active_at_end",
            "churn_rate",
        )
    )
