"""Banner recommendations from a latent-class model of clicks.

Users are assigned to latent groups, each with its own click rate for every banner. Groups are initialised
from the declared segments; users are then reassigned to the group that best explains their clicks, and the
rates are re-estimated. Banners are ranked once per group, which avoids scoring every user-banner pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bannerlake.functions import measures
from bannerlake.operators.joins import LookupTable
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint, checkpoint_with_metrics

# Prior strength, in expected clicks, for group and banner click rates and for a user's click propensity.
BANNER_PRIOR_CLICKS = 8.0
USER_PRIOR_CLICKS = 3.0
# The prior for the overall click rate is one click per this many impressions.
PRIOR_IMPRESSIONS = 20
# Prior log-odds in favour of the user's declared segment.
DECLARED_LOG_ODDS = 2.5


def _map_segments_to_groups(
    df: DataFrame, segment_col: str, group_lookup: LookupTable, output_col: str
) -> DataFrame:
    """Replace a segment column with its group number, using 0 for null or unknown segments."""
    joined = group_lookup.attach(df.withColumnRenamed(segment_col, "segment"), "left")
    return joined.withColumn(output_col, F.zeroifnull("number")).drop(
        "segment", "number"
    )


def _smoothed_lift(
    observed_clicks: Column, expected_clicks: Column, prior_clicks: float
) -> Column:
    return (observed_clicks + prior_clicks) / (expected_clicks + prior_clicks)


def _build_user_interactions(loaded: Loaded, group_lookup: LookupTable) -> DataFrame:
    """Count impressions and clicks per user and banner, and assign each user to their `declared` group.

    A user with no impressions gets a single row with a null banner.
    """
    user_groups = _map_segments_to_groups(
        loaded.profiles().select("user_id", "segment"),
        "segment",
        group_lookup,
        "declared",
    )
    return (
        loaded.impressions()
        .groupBy("user_id", "banner_id")
        .agg(measures.impressions(), measures.clicked())
        .join(user_groups, "user_id", "full")
        .fillna(0, ["declared"])
        .withColumns({"group": F.col("declared"), "habit": F.lit(1.0)})
    )


def _estimate_group_click_rates(
    interactions: DataFrame, catalogue: DataFrame, overall_rate: float
) -> DataFrame:
    """Estimate the click `rate` of each banner in each group.

    The overall rate is multiplied by three smoothed lifts: the group's lift on banners that do (or do not)
    target it, the banner's lift across all users, and the banner's lift within the group. Smoothing shrinks
    lifts with little data towards 1, so small groups stay close to the population rate.
    """
    impressions = F.col("impressions")
    clicked = F.col("clicked")
    rate = F.col("rate")

    def adjust_rate(window: WindowSpec) -> Column:
        return rate * _smoothed_lift(
            F.sum(clicked).over(window),
            F.sum(impressions * rate).over(window),
            BANNER_PRIOR_CLICKS,
        )

    counts = interactions.groupBy("banner_id", "group").agg(
        *measures.totals("impressions", "clicked")
    )
    return (
        catalogue.join(counts, ["banner_id", "group"], "left")
        .fillna(0)
        .withColumn("rate", F.lit(overall_rate))
        .withColumn(
            "rate",
            adjust_rate(
                Window.partitionBy("group", F.col("group") == F.col("aimed_at"))
            ),
        )
        .withColumn("rate", adjust_rate(Window.partitionBy("banner_id")))
        .select(
            "banner_id",
            "group",
            (
                rate * _smoothed_lift(clicked, impressions * rate, BANNER_PRIOR_CLICKS)
            ).alias("rate"),
        )
    )


def _reassign_groups(interactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Reassign each user to the most probable group given their clicked and unclicked impressions.

    The user's overall click propensity (`habit`) is integrated out, so only the choice of banners matters.
    """
    banner_rates = rates.groupBy("banner_id").agg(
        F.sort_array(F.collect_list(F.struct("group", "rate"))).alias("rates")
    )
    rate, clicks = F.col("rate"), F.sum("clicked")
    expected = F.sum(F.col("impressions") * rate)
    log_rate_sum = F.sum(F.col("clicked") * F.log(rate))
    log_likelihood = log_rate_sum - (USER_PRIOR_CLICKS + clicks) * F.log(
        USER_PRIOR_CLICKS + expected
    )
    log_prior = F.when(
        F.col("declared") == F.col("group"), DECLARED_LOG_ODDS
    ).otherwise(0.0)
    best_groups = (
        LookupTable(banner_rates.withColumn("rates", F.col("rates.rate")), "banner_id")
        .attach(interactions)
        .select(
            "user_id",
            "declared",
            "impressions",
            "clicked",
            F.posexplode("rates").alias("group", "rate"),
        )
        .groupBy("user_id", "declared", "group")
        .agg(
            (log_likelihood + log_prior).alias("fit"),
            _smoothed_lift(clicks, expected, USER_PRIOR_CLICKS).alias("habit"),
        )
        .groupBy("user_id")
        .agg(F.max(F.struct("fit", "group", "habit")).alias("best"))
    )
    updated_cols = {
        name: F.coalesce(F.col(f"best.{name}"), name) for name in ("group", "habit")
    }
    return (
        interactions.join(best_groups, "user_id", "left")
        .withColumns(updated_cols)
        .select(*interactions.columns)
    )


def _get_top_unseen_banners(
    interactions: DataFrame, rates: DataFrame, places: int
) -> DataFrame:
    """Return each user's top `places` unseen banners by group ranking, with the `rate` and the user's `habit`."""
    rank_window = Window.partitionBy("group").orderBy(F.desc("rate"), "banner_id")
    rank_lookup = LookupTable(
        rates.withColumn("rank", F.row_number().over(rank_window)), "group", "banner_id"
    )
    # The array of seen ranks is bounded by the catalogue size; the best unseen ranks are the first ones missing from it.
    unseen_ranks = F.slice(
        F.array_except(F.sequence(F.lit(1), F.array_size("seen") + places), "seen"),
        1,
        places,
    )
    top_ranks = (
        rank_lookup.attach(interactions, "left")
        .groupBy("user_id", "group", "habit")
        .agg(F.collect_list("rank").alias("seen"))
        .select(
            "user_id",
            "group",
            "habit",
            F.posexplode(unseen_ranks).alias("position", "rank"),
        )
    )
    return (
        LookupTable(rank_lookup.table, "group", "rank")
        .attach(top_ranks)
        .withColumn("place", F.col("position") + 1)
    )


def banner_recommendations(
    spark: SparkSession, source: Source, places: int = 5, passes: int = 1
) -> DataFrame:
    """Recommend the unseen catalogue banners with the highest click probability for every known user.

    Columns: `user_id`, `place` (1-based), `banner_id`, `click_probability`. Users without impressions
    get the ranking of their declared segment.
    """
    loaded = Loaded(spark, source)
    segments = loaded.profiles().select("segment").dropna().distinct()
    numbered_segments, segment_metrics = checkpoint_with_metrics(
        segments.withColumn("number", F.row_number().over(Window.orderBy("segment"))),
        segments=F.count("*"),
    )
    group_lookup = LookupTable(numbered_segments, "segment")
    banners = loaded.banners().select("banner_id", "target_audience_segment")
    targets = _map_segments_to_groups(
        banners, "target_audience_segment", group_lookup, "aimed_at"
    )
    catalogue = checkpoint(
        targets.withColumn(
            "group", F.explode(F.sequence(F.lit(0), F.lit(segment_metrics["segments"])))
        )
    )
    overall_rate = (measures.total("clicked") + 1) / (
        measures.total("impressions") + PRIOR_IMPRESSIONS
    )
    interactions, metrics = checkpoint_with_metrics(
        _build_user_interactions(loaded, group_lookup), rate=overall_rate
    )
    for _ in range(passes):
        interactions = checkpoint(
            _reassign_groups(
                interactions,
                _estimate_group_click_rates(interactions, catalogue, metrics["rate"]),
            )
        )
    click_probability = F.least(F.col("rate") * F.col("habit"), F.lit(1.0)).alias(
        "click_probability"
    )
    top_banners = _get_top_unseen_banners(
        interactions,
        _estimate_group_click_rates(interactions, catalogue, metrics["rate"]),
        places,
    )
    return top_banners.select("user_id", "place", "banner_id", click_probability)
