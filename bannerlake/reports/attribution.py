"""Reports that attribute app installs and orders to banners and campaigns."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import ATTRIBUTION_PERIOD, FIRST_ORDER, SIGN_UP
from bannerlake.functions import measures
from bannerlake.functions.money import multiply_amount, unrounded_unit_cost
from bannerlake.functions.text import action_labels
from bannerlake.operators.attribution import (
    credit_touches,
    near_installs,
    with_last_click,
)
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.operators.timeline import with_running_aggregates
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import checkpoint


def last_click_attribution(
    spark: SparkSession, source: Source, period: timedelta = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Attribute each install to the user's last click within the lookback `period`, if any."""
    loaded = Loaded(spark, source)
    return with_last_click(
        loaded.distinct_installs(), loaded.clicks("campaign_id"), period
    ).select(
        "user_id",
        "install_timestamp",
        "banner_id",
        "campaign_id",
        "click_timestamp",
        "delay_seconds",
    )


def multi_touch_attribution(
    spark: SparkSession, source: Source, period: timedelta = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Return each campaign's touched installs and its first-touch, last-touch and linear attribution credit."""
    loaded = Loaded(spark, source)
    lookback_filter = partial(
        near_installs, installs=loaded.installs(timed=True), period=period
    )
    touches = loaded.campaign_impressions(only=lookback_filter)
    return (
        credit_touches(touches, loaded.distinct_installs(), period)
        .groupBy("campaign_id")
        .agg(
            *measures.totals(
                "touched_installs", "first_touch", "last_touch", "linear_credit"
            )
        )
        .withColumn("linear_credit", F.col("linear_credit").cast("double"))
    )


def campaign_acquisition_cost(
    spark: SparkSession, source: Source, period: timedelta = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Return each campaign's spend on active days and its cost per new user and buyer, using last-click attribution."""
    loaded = Loaded(spark, source)
    last_orders = (
        loaded.sessions_with(FIRST_ORDER)
        .groupBy("user_id")
        .agg(F.max("session_start").alias("last_order"))
    )
    has_ordered = F.col("last_order") >= F.col("install_timestamp")
    conversions = (
        with_last_click(loaded.first_installs(), loaded.clicks("campaign_id"), period)
        .join(last_orders, "user_id", "left")
        .groupBy("campaign_id")
        .agg(F.count("*").alias("installs"), F.count_if(has_ordered).alias("buyers"))
    )
    active_days = (
        loaded.campaign_impressions(timed=True)
        .groupBy("campaign_id")
        .agg(F.count_distinct(measures.event_day()).alias("active_days"))
    )
    spend = multiply_amount("daily_budget", F.col("active_days"))
    return (
        loaded.campaigns()
        .join(active_days, "campaign_id", "left")
        .join(conversions, "campaign_id", "left")
        .fillna(0, ["active_days", "installs", "buyers"])
        .select(
            "campaign_id",
            "active_days",
            spend.alias("spend"),
            "installs",
            "buyers",
            unrounded_unit_cost(spend, F.col("installs")).alias("cost_per_install"),
            unrounded_unit_cost(spend, F.col("buyers")).alias("cost_per_buyer"),
        )
    )


def install_source_check(
    spark: SparkSession, source: Source, period: timedelta = ATTRIBUTION_PERIOD
) -> DataFrame:
    """Count installs per declared source by whether they followed a logged click, only a view, or neither."""
    loaded = Loaded(spark, source)
    time = F.col("time")
    impression_time = F.col("event_timestamp")
    installs = (
        loaded.installs().distinct().withColumnRenamed("install_timestamp", "time")
    )
    lookback_filter = partial(
        near_installs, installs=loaded.installs(timed=True), period=period
    )
    touches = loaded.impressions(only=lookback_filter).drop("banner_id")
    timeline = union_all(
        [
            touches.withColumn("time", impression_time),
            installs.filter(time.isNotNull()).withColumn("is_install", F.lit(True)),
        ]
    )
    last_touch_aggs = {
        "last_view": (F.max, impression_time),
        "last_click": (F.max, F.when(measures.is_click(), impression_time)),
    }
    timed_installs = with_running_aggregates(
        timeline,
        ["user_id"],
        ["time", F.asc_nulls_first("is_install")],
        **last_touch_aggs
    ).filter("is_install")
    evidence = (
        F.when(time.isNull(), "untimed")
        .when(F.col("last_click") >= time - F.lit(period), "click")
        .when(F.col("last_view") >= time - F.lit(period), "view")
        .otherwise("none")
    )
    return (
        union_all([timed_installs, installs.filter(time.isNull())])
        .groupBy("source", evidence.alias("evidence"))
        .agg(F.count("*").alias("installs"))
        .withColumn("source_share", measures.share_of_group_total("installs", "source"))
    )


def conversion_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count users per segment at each stage of the ordered funnel: impression, click, install, sign-up, order.

    Each stage needs only the earliest timestamp per user, so no deduplication is required. Each feed is read once.
    """
    loaded = Loaded(spark, source)
    first_click = F.min(F.when(measures.is_click(), F.col("event_timestamp"))).alias(
        "reached_at"
    )
    viewers = checkpoint(
        loaded.records(IMPRESSIONS, timed=True).groupBy("user_id").agg(first_click)
    )
    funnel_label = F.explode(
        F.array_intersect(
            action_labels(F.col("actions")), F.lit([SIGN_UP, FIRST_ORDER])
        )
    )
    sessions = checkpoint(
        loaded.actions(timed=True).select(
            "user_id", "session_start", funnel_label.alias("label")
        )
    )
    post_click_stages = {
        "installed": loaded.installs(timed=True).select("user_id", "install_timestamp"),
        "signed_up": sessions.filter(F.col("label") == SIGN_UP).drop("label"),
        "ordered": sessions.filter(F.col("label") == FIRST_ORDER).drop("label"),
    }
    user_stages = [
        viewers.select(
            "user_id", F.col("reached_at").isNotNull().cast("int").alias("stage")
        )
    ]
    stage_lookup = LookupTable(viewers.dropna(), "user_id")
    for stage_index, stage_events in enumerate(post_click_stages.values(), start=2):
        eligible_events = stage_lookup.attach(
            stage_events.toDF("user_id", "time")
        ).filter(F.col("time") >= F.col("reached_at"))
        stage_lookup = LookupTable(
            eligible_events.groupBy("user_id").agg(F.min("time").alias("reached_at")),
            "user_id",
        )
        user_stages.append(
            stage_lookup.table.select("user_id", F.lit(stage_index).alias("stage"))
        )
    stages = ["saw", "clicked", *post_click_stages]
    return (
        union_all(user_stages)
        .groupBy("user_id")
        .agg(F.max("stage").alias("stage"))
        .join(loaded.profiles(), "user_id", "left")
        .groupBy("segment")
        .agg(
            *(
                F.count_if(F.col("stage") >= stage_index).alias(name)
                for stage_index, name in enumerate(stages)
            )
        )
    )
