"""Iterative score propagation over the bipartite graph of users and the banners they saw or clicked."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bannerlake.defaults import FIRST_ORDER
from bannerlake.functions import measures
from bannerlake.operators.joins import LookupTable
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import cached, checkpoint


def _cache_partitioned_by_user(edges: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache distinct user-banner edges, partitioned and sorted by user. A user has at most one edge per banner.

    Each iteration can then compute user values within a partition and shuffle only partial sums per
    banner, so the edges are shuffled once regardless of the number of iterations.
    """
    return cached(edges.repartition("user_id").sortWithinPartitions("user_id"))


def _over_user_window(aggregate: Column) -> Column:
    return aggregate.over(Window.partitionBy("user_id"))


def audience_adjusted_banner_lift(
    spark: SparkSession, source: Source, passes: int = 10
) -> DataFrame:
    """Compute each banner's click lift, both raw and adjusted for its audience's click propensity.

    Click probability is modelled as the global CTR times a user factor times a banner factor. The
    factors are fitted by alternating updates, each smoothed with a pseudocount of one click.
    """
    impression_count = F.col("impressions")
    click_count = F.col("clicked")
    impressions = (
        Loaded(spark, source).impressions().filter(F.col("banner_id").isNotNull())
    )
    counts = impressions.groupBy("user_id", "banner_id").agg(
        measures.impressions(), measures.clicked()
    )

    def build_banner_lookup(df: DataFrame, factor: Column) -> LookupTable:
        totals = F.struct(*measures.totals("impressions", "clicked")).alias("totals")
        return LookupTable(
            df.groupBy("banner_id").agg(totals, factor.alias("factor")), "banner_id"
        )

    with _cache_partitioned_by_user(counts) as edges:
        banners = build_banner_lookup(edges, F.lit(1.0))
        global_ctr = (
            banners.table.agg(
                F.sum("totals.clicked") / F.sum("totals.impressions")
            ).first()[0]
            or 0.0
        )

        def compute_lift(clicks: Column, exposure: Column) -> Column:
            return (1 + clicks) / (1 + global_ctr * exposure)

        user_factor = compute_lift(
            _over_user_window(F.sum(click_count)),
            _over_user_window(F.sum(impression_count * F.col("factor"))),
        )
        banner_factor = compute_lift(
            F.sum(click_count), F.sum(impression_count * F.col("user_factor"))
        )
        for _ in range(passes):
            banners = build_banner_lookup(
                banners.attach(edges).withColumn("user_factor", user_factor),
                banner_factor,
            )
    raw_lift = compute_lift(F.col("totals.clicked"), F.col("totals.impressions")).alias(
        "raw_lift"
    )
    return banners.table.select(
        "banner_id", "totals.*", raw_lift, F.col("factor").alias("adjusted_lift")
    )


def lookalike_scores(
    spark: SparkSession, source: Source, passes: int = 10, restart: float = 0.2
) -> DataFrame:
    """Score users who clicked from 0 to 1 by label propagation from users who made a first order.

    Each iteration sets a banner's score to the mean over users who clicked it, and a user's score to the
    mean over their banners, blended with their own buyer label using the weight `restart`.
    """
    loaded = Loaded(spark, source)
    buyers = (
        loaded.sessions_with(FIRST_ORDER)
        .select("user_id", F.lit(True).alias("is_buyer"))
        .distinct()
    )
    clicks = loaded.records(IMPRESSIONS).filter(
        measures.is_click() & F.col("banner_id").isNotNull()
    )
    click_edges = clicks.select("user_id", "banner_id").distinct()
    seed_score = F.col("is_buyer").cast("double")
    score = restart * seed_score + (1 - restart) * _over_user_window(F.avg("value"))

    with _cache_partitioned_by_user(
        click_edges.join(buyers, "user_id", "left").fillna(False)
    ) as edges:
        scored_edges = edges.withColumn("score", seed_score)
        for _ in range(passes):
            banners = LookupTable(
                scored_edges.groupBy("banner_id").agg(F.avg("score").alias("value")),
                "banner_id",
            )
            scored_edges = banners.attach(edges).withColumn("score", score)
        return checkpoint(
            scored_edges.groupBy("user_id", "is_buyer").agg(
                F.max("score").alias("score")
            )
        )
