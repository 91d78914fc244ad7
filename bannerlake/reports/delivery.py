"""Delivery reports: impressions and click-through rate by placement, time and creative.

Impressions are always aggregated first, so later windows and joins process only summary rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.functions import measures
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.sizing import get_shuffle_partitions

# The bit set in the `rolled_up` grouping ID when a cube row aggregates over that column.
CUBE_GROUPING_BITS = {"placement": 8, "device_type": 4, "os": 2, "geo": 1}


def delivery_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Return a cube of impressions, click-through rate and exact reach over placement, device type, OS and geo.

    A built-in cube with a distinct count would shuffle sixteen copies of the audience. Repartitioning the
    summary rows by user first lets each user's rows be exploded and aggregated within one task. The partition
    count is explicit because Spark would otherwise choose it from the data size before the explode.
    """
    sum_exprs = measures.totals("impressions", "clicked")
    rolled_up = F.col("rolled_up")
    masked_dimensions = {
        name: F.when(rolled_up.bitwiseAND(bit) == 0, F.col(name))
        for name, bit in CUBE_GROUPING_BITS.items()
    }
    return (
        Loaded(spark, source)
        .impressions(*CUBE_GROUPING_BITS)
        .groupBy("user_id", *CUBE_GROUPING_BITS)
        .agg(measures.impressions(), measures.clicked())
        .repartition(get_shuffle_partitions(spark), "user_id")
        .withColumn(
            "rolled_up",
            F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_GROUPING_BITS.values())))),
        )
        .withColumns(masked_dimensions)
        .groupBy("user_id", "rolled_up", *CUBE_GROUPING_BITS)
        .agg(*sum_exprs)
        .groupBy("rolled_up", *CUBE_GROUPING_BITS)
        .agg(*sum_exprs, F.count("*").alias("reach"))
        .select("*", measures.click_through_rate())
    )


def daypart_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each placement's traffic and click-through rate by UTC day of week (Monday = 1) and hour."""
    time = F.col("event_timestamp")
    return (
        Loaded(spark, source)
        .impressions("placement", timed=True)
        .groupBy(
            "placement",
            (F.weekday(time) + 1).alias("day_of_week"),
            F.hour(time).alias("hour_of_day"),
        )
        .agg(measures.impressions(), measures.clicked())
        .select(
            "*",
            measures.click_through_rate(),
            measures.share_of_group_total("impressions", "placement").alias(
                "traffic_share"
            ),
        )
    )


def creative_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return banner counts, delivery and click-through rate by creative type and size, including unserved banners."""
    loaded = Loaded(spark, source)
    banner_totals = (
        loaded.impressions()
        .groupBy("banner_id")
        .agg(measures.impressions(), measures.clicked())
    )
    return (
        loaded.banners()
        .join(banner_totals, "banner_id", "left")
        .groupBy("creative_type", "size")
        .agg(
            F.count("*").alias("banners"),
            F.count("impressions").alias("banners_shown"),
            measures.total("impressions").alias("impressions"),
            measures.total("clicked").alias("clicked"),
        )
        .select("*", measures.click_through_rate())
    )


def _banner_totals(loaded: Loaded) -> DataFrame:
    impressions = loaded.campaign_impressions().filter(F.col("banner_id").isNotNull())
    return impressions.groupBy("campaign_id", "banner_id").agg(
        measures.impressions(), measures.clicked()
    )


def top_banners_per_campaign(
    spark: SparkSession, source: Source, places: int = 3
) -> DataFrame:
    """Return each campaign's most clicked banners with their messages, breaking ties by fewest impressions."""
    loaded = Loaded(spark, source)
    rank_window = Window.partitionBy("campaign_id").orderBy(
        F.desc("clicked"), "impressions", "banner_id"
    )
    return (
        _banner_totals(loaded)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(loaded.banners(), "banner_id", "left")
        .select(
            "campaign_id", "place", "banner_id", "message", "impressions", "clicked"
        )
    )


def banner_significance(spark: SparkSession, source: Source) -> DataFrame:
    """Run a two-proportion z-test of each banner's click-through rate against the rest of its campaign."""
    campaign_window = Window.partitionBy("campaign_id")
    impressions = F.col("impressions")
    clicked = F.col("clicked")
    other_impressions = F.col("other_impressions")
    campaign_impressions = F.sum(impressions).over(campaign_window)
    campaign_clicked = F.sum(clicked).over(campaign_window)
    variance = (
        F.col("pooled")
        * (1 - F.col("pooled"))
        * (1 / impressions + F.try_divide(F.lit(1), other_impressions))
    )
    return (
        _banner_totals(Loaded(spark, source))
        .select(
            "campaign_id",
            "banner_id",
            "impressions",
            measures.click_through_rate(),
            (campaign_impressions - impressions).alias("other_impressions"),
            F.try_divide(
                campaign_clicked - clicked, campaign_impressions - impressions
            ).alias("other_rate"),
            (campaign_clicked / campaign_impressions).alias("pooled"),
        )
        .withColumn(
            "z_score",
            F.try_divide(F.col("click_rate") - F.col("other_rate"), F.sqrt(variance)),
        )
        .drop("pooled")
    )


def click_rate_anomalies(
    spark: SparkSession, source: Source, baseline_days: int = 7, threshold: float = 3.0
) -> DataFrame:
    """Compute z-scores for each campaign's daily clicks against its trailing click-through rate and flag anomalies."""
    baseline_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("event_day"))
        .rangeBetween(-baseline_days, -1)
    )
    expected_clicks = F.col("impressions") * F.col("baseline_rate")
    z_score = F.try_divide(
        F.col("clicked") - expected_clicks,
        F.sqrt(expected_clicks * (1 - F.col("baseline_rate"))),
    )
    return (
        Loaded(spark, source)
        .campaign_impressions(timed=True)
        .groupBy("campaign_id", measures.event_day())
        .agg(measures.impressions(), measures.clicked())
        .withColumn(
            "baseline_rate",
            F.sum("clicked").over(baseline_window)
            / F.sum("impressions").over(baseline_window),
        )
        .withColumn("z_score", F.round(z_score, 6))
        .withColumn("unusual", F.coalesce(F.abs("z_score") > threshold, F.lit(False)))
    )
