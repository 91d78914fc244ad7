"""Click fraud reports: automated click patterns that distort the cost per click."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import ATTRIBUTION_PERIOD
from bannerlake.functions import measures
from bannerlake.functions.money import unit_cost
from bannerlake.operators.attribution import with_last_click
from bannerlake.operators.components import connected_components
from bannerlake.operators.joins import LookupTable
from bannerlake.operators.timeline import with_rolling_count
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.workspace import checkpoint


def click_burst_users(
    spark: SparkSession,
    source: Source,
    least_clicks: int = 5,
    span: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Return users with `least_clicks` or more clicks within `span`, their peak burst and when it first occurred."""
    clicks = Loaded(spark, source).clicks("campaign_id")
    return (
        with_rolling_count(clicks, ["user_id"], "event_timestamp", span, "burst")
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("peak_clicks"),
            F.min(F.struct(-F.col("burst"), "event_timestamp"))[
                "event_timestamp"
            ].alias("peak_time"),
            F.count("*").alias("clicked"),
            F.count_distinct("campaign_id").alias("campaigns"),
        )
        .filter(F.col("peak_clicks") >= least_clicks)
    )


def valid_click_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return each known campaign's CPC, both as stored and excluding clicks from `click_burst_users`."""
    loaded = Loaded(spark, source)
    budget = F.col("daily_budget")
    clicks = F.col("clicks")
    suspect_users = LookupTable(
        click_burst_users(spark, source).select(
            "user_id", F.lit(True).alias("is_suspect")
        ),
        "user_id",
    )
    click_totals = (
        suspect_users.attach(
            loaded.campaign_impressions().filter(F.col("is_clicked") != 0), "left"
        )
        .groupBy("campaign_id")
        .agg(
            measures.clicks(),
            F.sum(F.when(F.col("is_suspect"), F.col("is_clicked"))).alias(
                "suspect_clicks"
            ),
        )
    )
    return (
        loaded.campaigns()
        .join(click_totals, "campaign_id", "left")
        .fillna(0, ["clicks", "suspect_clicks"])
        .select(
            "campaign_id",
            "clicks",
            "suspect_clicks",
            unit_cost(budget, clicks).alias("calculated_cpc"),
            unit_cost(budget, clicks - F.col("suspect_clicks")).alias("valid_cpc"),
        )
    )


def click_rings(spark: SparkSession, source: Source) -> DataFrame:
    """Find connected components of users who clicked the same banner at the same timestamp.

    Users in each such group are linked to its minimum user ID rather than pairwise, which yields
    the same components with one edge per click. The ring ID is the component's minimum user ID.
    """
    group_keys = ("event_timestamp", "banner_id")
    clicks = checkpoint(
        Loaded(spark, source)
        .clicks()
        .filter(F.col("banner_id").isNotNull())
        .drop("is_clicked")
    )
    click_groups = clicks.groupBy(*group_keys).agg(
        F.min("user_id").alias("a"), F.count("*").alias("users")
    )
    multi_user_groups = click_groups.filter(F.col("users") > 1)
    edges = (
        LookupTable(multi_user_groups, *group_keys)
        .attach(clicks)
        .select("a", F.col("user_id").alias("b"))
    )
    members = connected_components(edges)
    rings = members.groupBy("component").agg(
        F.min("member").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return (
        LookupTable(rings, "component")
        .attach(members)
        .select(F.col("member").alias("user_id"), "ring_id", "ring_size")
    )


def install_timing_check(
    spark: SparkSession,
    source: Source,
    too_soon: timedelta = timedelta(seconds=30),
    too_late: timedelta = timedelta(hours=24),
    period: timedelta = ATTRIBUTION_PERIOD,
) -> DataFrame:
    """Count attributed installs with an implausible click-to-install time, per campaign and placement.

    An app cannot be downloaded within `too_soon`, so a shorter delay suggests click injection after
    the download started. Many delays longer than `too_late` suggest click spamming, where clicks
    are sent in bulk to claim credit for organic installs.
    """
    loaded = Loaded(spark, source)
    delay = F.col("delay_seconds")
    return (
        with_last_click(
            loaded.distinct_installs(),
            loaded.clicks("campaign_id", "placement"),
            period,
        )
        .filter(delay.isNotNull())
        .groupBy("campaign_id", "placement")
        .agg(
            F.count("*").alias("installs"),
            F.count_if(delay < too_soon.total_seconds()).alias("too_soon"),
            F.count_if(delay > too_late.total_seconds()).alias("too_late"),
        )
        .withColumn(
            "suspect_share", (F.col("too_soon") + F.col("too_late")) / F.col("installs")
        )
    )
