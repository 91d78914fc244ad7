"""Audience reports: targeting, reach, frequency, overlap and sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import SESSION_GAP
from bannerlake.functions import measures
from bannerlake.operators.cooccurrence import MembershipMatrix, join_set_attributes
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.operators.sessions import (
    pre_aggregate_spans,
    span_aggregates,
    with_session_number,
)
from bannerlake.operators.timeline import with_lag
from bannerlake.plans.loaded import Loaded, Source


def audience_targeting_match(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's delivery share and click-through rate, split by match with the banner's target segment.

    Impressions are aggregated before the profile join, so a heavy user contributes only a few rows to it.
    """
    loaded = Loaded(spark, source)
    sum_exprs = measures.totals("impressions", "clicked")
    target_segments = LookupTable(
        loaded.banners().select("banner_id", "target_audience_segment"), "banner_id"
    )
    is_on_target = F.col("segment") == F.col("target_audience_segment")
    targeting = (
        F.when(is_on_target, "on_target")
        .when(~is_on_target, "off_target")
        .otherwise("unknown")
    )
    return (
        target_segments.attach(loaded.impressions("campaign_id"), "left")
        .groupBy("user_id", "campaign_id", "target_audience_segment")
        .agg(measures.impressions(), measures.clicked())
        .join(loaded.profiles(), "user_id", "left")
        .groupBy("user_id", "campaign_id", targeting.alias("targeting"))
        .agg(*sum_exprs)
        .groupBy("campaign_id", "targeting")
        .agg(*sum_exprs, F.count("*").alias("reach"))
        .select(
            "*",
            measures.click_through_rate(),
            measures.share_of_group_total("impressions", "campaign_id").alias(
                "delivery_share"
            ),
        )
    )


def reach_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's exact reach and frequency statistics. The median comes from a frequency histogram."""
    frequency = F.col("frequency")
    users = F.col("users")
    campaign_window = Window.partitionBy("campaign_id")
    midpoint_offset = 2 * F.sum(users).over(campaign_window.orderBy(frequency)) - F.sum(
        users
    ).over(campaign_window)
    lower_median = F.min(F.when(F.col("past_middle") >= 0, frequency))
    upper_median = F.min(F.when(F.col("past_middle") > 0, frequency))
    return (
        Loaded(spark, source)
        .campaign_impressions()
        .groupBy("campaign_id", "user_id")
        .agg(F.count("*").alias("frequency"))
        .groupBy("campaign_id", "frequency")
        .agg(F.count("*").alias("users"))
        .withColumn("past_middle", midpoint_offset)
        .groupBy("campaign_id")
        .agg(
            F.sum(frequency * users).alias("impressions"),
            F.sum(users).alias("reach"),
            measures.total(F.when(frequency >= 3, users)).alias("reach_3_plus"),
            measures.total(F.when(frequency >= 10, users)).alias("reach_10_plus"),
            (F.sum(frequency * users) / F.sum(users)).alias("mean_frequency"),
            ((lower_median + upper_median) / 2).alias("median_frequency"),
            F.max(frequency).alias("max_frequency"),
        )
    )


def frequency_response(
    spark: SparkSession, source: Source, last_exposure: int = 20
) -> DataFrame:
    """The click rate of a user's first, second, ... sight of a campaign; `last_exposure` stands for all later ones.

    Only the early exposures are numbered, and Spark picks their candidates before the shuffle, so no
    task sorts a heavy user's whole history. The last row is what remains of the grand total.
    """
    impressions = Loaded(spark, source).campaign_impressions(timed=True)
    exposure_window = Window.partitionBy("user_id", "campaign_id").orderBy(
        "event_timestamp", F.asc_nulls_last("banner_id")
    )
    early_exposures = (
        impressions.withColumn("exposure_no", F.row_number().over(exposure_window))
        .filter(F.col("exposure_no") < last_exposure)
        .groupBy("exposure_no")
        .agg(measures.impressions(), measures.clicked())
        .withColumn("sign", F.explode(F.lit([1, -1])))
    )
    grand_total = impressions.agg(
        measures.impressions(), measures.clicked(), F.lit(1).alias("sign")
    )
    exposure_no = F.coalesce(
        F.when(F.col("sign") > 0, F.col("exposure_no")), F.lit(last_exposure)
    )
    return (
        union_all([early_exposures, grand_total])
        .groupBy(exposure_no.alias("exposure_no"))
        .agg(
            *(
                F.sum(F.col("sign") * F.col(name)).alias(name)
                for name in ("impressions", "clicked")
            )
        )
        .filter(F.col("impressions") > 0)
        .select("*", measures.click_through_rate())
    )


def frequency_cap_excess(
    spark: SparkSession,
    source: Source,
    cap: int = 3,
    period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Count each campaign's impressions that exceed a frequency cap of `cap` per user within a rolling `period`."""
    impressions = (
        Loaded(spark, source).campaign_impressions(timed=True).drop("banner_id")
    )
    time_col = "event_timestamp"
    is_excess = F.col("capped_since") >= F.col(time_col) - F.lit(period)
    return (
        with_lag(
            impressions,
            ["user_id", "campaign_id"],
            [time_col],
            time_col,
            "capped_since",
            offset=cap,
        )
        .groupBy("campaign_id")
        .agg(
            measures.impressions(),
            F.count_if(is_excess).alias("excess_impressions"),
            F.count_if(is_excess & measures.is_click()).alias("excess_clicked"),
            F.count_distinct(F.when(is_excess, F.col("user_id"))).alias("excess_users"),
        )
        .withColumn("excess_share", F.col("excess_impressions") / F.col("impressions"))
    )


def cumulative_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return each campaign's daily, incremental and cumulative reach, to show when its audience saturates."""
    first_day = F.min("event_day").over(Window.partitionBy("user_id", "campaign_id"))
    return (
        Loaded(spark, source)
        .campaign_impressions(timed=True)
        .select("user_id", "campaign_id", measures.event_day())
        .distinct()
        .withColumn("is_new", F.col("event_day") == first_day)
        .groupBy("campaign_id", "event_day")
        .agg(F.count("*").alias("daily_reach"), F.count_if("is_new").alias("new_users"))
        .withColumn(
            "total_reach",
            F.sum("new_users").over(
                Window.partitionBy("campaign_id").orderBy("event_day")
            ),
        )
    )


def exclusive_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count each campaign's users who were not reached by any other campaign."""
    return (
        Loaded(spark, source)
        .campaign_impressions()
        .select("user_id", "campaign_id")
        .distinct()
        .withColumn(
            "is_exclusive", F.count("*").over(Window.partitionBy("user_id")) == 1
        )
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("reach"),
            F.count_if("is_exclusive").alias("exclusive_users"),
        )
        .withColumn("exclusive_share", F.col("exclusive_users") / F.col("reach"))
    )


def campaign_audience_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact shared user count and the Jaccard similarity for each pair of campaign audiences."""
    campaign_users = (
        Loaded(spark, source)
        .campaign_impressions()
        .select("campaign_id", "user_id")
        .distinct()
    )
    audiences = MembershipMatrix(campaign_users.toDF("set_id", "member"))
    jaccard = F.col("shared") / (
        F.col("members_a") + F.col("members_b") - F.col("shared")
    )
    return (
        join_set_attributes(audiences.shared(), audiences.sizes())
        .select("set_a", "set_b", "shared", "members_a", "members_b", jaccard)
        .toDF(
            "campaign_a", "campaign_b", "shared_users", "reach_a", "reach_b", "jaccard"
        )
    )


def impression_sessions(
    spark: SparkSession, source: Source, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Count impressions, clicks and campaigns per user session, splitting on inactivity longer than `gap`.

    Sessions are merged per half hour, then per day, then across days. Each step reduces a heavy user
    to one row per campaign and period, so no task ever holds all of a user's impressions.
    """
    count_cols = ("impressions", "clicked")
    time = F.col("event_timestamp")
    events = (
        Loaded(spark, source)
        .impressions("campaign_id", timed=True)
        .withColumns({"first_time": time, "last_time": time})
        .withColumns(
            {"impressions": F.lit(1), "clicked": measures.is_click().cast("int")}
        )
    )
    spans = pre_aggregate_spans(events, ["user_id", "campaign_id"], gap, *count_cols)
    daily_sessions = (
        with_session_number(
            spans.select("*", measures.event_day("first_time")),
            ["user_id", "event_day"],
            gap,
        )
        .groupBy("user_id", "event_day", "session_no", "campaign_id")
        .agg(*span_aggregates(*count_cols))
    )
    return (
        with_session_number(daily_sessions, ["user_id"], gap)
        .groupBy("user_id", "session_no")
        .agg(
            *span_aggregates(*count_cols),
            F.count_distinct("campaign_id").alias("campaigns")
        )
    )
