"""Approximate quantiles and heavy hitters from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.operators.attribution import with_last_click
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import IMPRESSIONS

# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 10_000
# Partial sketches are merged in two stages, so that no single task has to merge them all.
MERGE_GROUPS = 512


def approx_install_delay_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 delay from last click to install, grouped by the click's placement."""
    loaded = Loaded(spark, source)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "delay_seconds", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(f"p{pct}_seconds")
        for index, pct in enumerate(percentiles)
    ]
    return (
        with_last_click(
            loaded.distinct_installs(), loaded.clicks("placement"), period=None
        )
        .filter(F.col("delay_seconds").isNotNull())
        .groupBy("placement")
        .agg(F.count("*").alias("installs"), quantiles.alias("quantiles"))
        .select("placement", "installs", *quantile_columns)
    )


def frequent_values(df: DataFrame, columns: list[str], share: float) -> DataFrame:
    """Find values that make up at least `share` of a column's non-null rows, in one pass that shuffles only sketches.

    The count error is less than half of `share`, so values with a frequency below `share / 2` are never reported.
    """
    # The frequent-items sketch has a maximum error of 3.5 * row count / number of counters.
    num_counters = F.lit(round(20 / share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("summary"), num_counters
    )
    # At most 2 / share values can each reach a frequency of share / 2.
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(round(2 / share))
    )
    return (
        df.unpivot([], columns, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .withColumn("merge_group", F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)))
        .groupBy("column_name", "merge_group")
        .agg(F.count("*").alias("column_rows"), partial_sketch.alias("summary"))
        .groupBy("column_name")
        .agg(F.sum("column_rows").alias("column_rows"), merged_sketch.alias("summary"))
        .select(
            "column_name",
            F.inline(top_k).alias("id_value", "estimated_rows"),
            "column_rows",
        )
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("column_rows"))
    )


def approx_frequent_ids(
    spark: SparkSession, folder: str, share: float = 0.001
) -> DataFrame:
    """Find the users, banners and campaigns that each account for at least `share` of the raw impression feed."""
    return frequent_values(
        read_feed(spark, folder, IMPRESSIONS.feed),
        ["user_id", "banner_id", "campaign_id"],
        share,
    )
