"""Distinct user counts with HyperLogLog. Duplicates do not affect a distinct count, so the feed is not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.functions.measures import event_day
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import new_folder, save

# 2^14 registers: at most 16 KB per sketch and a standard error of 0.8%. Counts for small audiences are nearly exact.
HLL_LG_CONFIG_K = 14


def _users_sketch() -> Column:
    # Hash the ID first, because the sketch ignores empty strings, which are valid IDs.
    return F.hll_sketch_agg(F.xxhash64("user_id"), HLL_LG_CONFIG_K)


def _campaign_rows(spark: SparkSession, source: Source, timed: bool) -> DataFrame:
    return (
        Loaded(spark, source)
        .records(IMPRESSIONS, timed)
        .filter(F.col("campaign_id").isNotNull())
    )


def approx_campaign_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Return the raw row count and estimated distinct users per campaign and geo."""
    return (
        _campaign_rows(spark, source, timed=False)
        .groupBy("campaign_id", "geo")
        .agg(
            F.count("*").alias("raw_rows"),
            F.hll_sketch_estimate(_users_sketch()).alias("reach"),
        )
    )


def rolling_reach(daily_sketches_df: DataFrame, *window_days: int) -> DataFrame:
    """Estimate distinct users over a trailing window of each length in `window_days`, using only the daily sketches."""
    window = Window.partitionBy("campaign_id").orderBy(F.unix_date("event_day"))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(window.rangeBetween(1 - days, 0))
        ).alias(f"reach_{days}d")
        for days in window_days
    ]
    return daily_sketches_df.select("campaign_id", "event_day", *estimates)


def approx_rolling_reach(
    spark: SparkSession, source: Source, sketch_path: str | None = None
) -> DataFrame:
    """Write one sketch per campaign and day to `sketch_path`, and estimate 7-day and 30-day reach from them."""
    impressions_df = _campaign_rows(spark, source, timed=True)
    daily_sketches_df = impressions_df.groupBy("campaign_id", event_day()).agg(
        _users_sketch().alias("users")
    )
    return rolling_reach(
        save(daily_sketches_df, sketch_path or new_folder(spark, "daily-reach")), 7, 30
    )
