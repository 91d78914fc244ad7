"""Fact load audits: conflicting duplicates, orphan keys and row count reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions.measures import total, totals
from bannerlake.operators.campaign_metrics import campaign_totals
from bannerlake.operators.joins import union_all
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import (
    ACTIONS,
    CAMPAIGNS,
    DIMENSIONS,
    IMPRESSIONS,
    INSTALLS,
    Table,
)


def _has_multiple_values(column: str) -> Column:
    """Check whether a column has more than one distinct value in a group, counting null as a value."""
    return (F.count(column) > 0) & (
        (F.count(column) < F.count("*")) | (F.min(column) != F.max(column))
    )


def duplicate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find impressions with conflicting duplicates, where deduplication could drop a click or change the campaign."""
    impressions = Loaded(spark, folder).records(IMPRESSIONS)
    versions = impressions.groupBy(*IMPRESSIONS.field_names).count()
    return (
        versions.groupBy(*IMPRESSIONS.repeat_key)
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("versions"),
            _has_multiple_values("campaign_id").alias("campaign_conflict"),
            _has_multiple_values("is_clicked").alias("click_conflict"),
        )
        .filter(F.col("versions") > 1)
        .select(
            "banner_id",
            "user_id",
            "event_timestamp",
            "copies",
            "versions",
            "campaign_conflict",
            "click_conflict",
        )
    )


def _referenced_ids(facts: DataFrame, table: Table) -> DataFrame:
    foreign_keys = [
        dimension.primary_key
        for dimension in DIMENSIONS
        if dimension.primary_key in table.field_names
    ]
    keys_df = facts.select(
        F.lit(table.name).alias("table_name"),
        F.col(table.time_column).alias("time"),
        *foreign_keys,
    )
    return keys_df.unpivot(
        ["table_name", "time"], foreign_keys, "column_name", "id"
    ).filter(F.col("id").isNotNull())


def _dimension_ids(loaded: Loaded) -> DataFrame:
    id_dfs = (
        loaded.records(table).select(F.lit(table.primary_key), table.primary_key)
        for table in DIMENSIONS
    )
    return union_all(df.toDF("column_name", "id") for df in id_dfs).distinct()


def _find_orphan_keys(loaded: Loaded) -> DataFrame:
    facts = {
        IMPRESSIONS: loaded.impressions("campaign_id"),
        INSTALLS: loaded.installs(),
        ACTIONS: loaded.actions(),
    }
    references = (
        union_all(_referenced_ids(df, table) for table, df in facts.items())
        .groupBy("table_name", "column_name", "id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    orphans = references.join(_dimension_ids(loaded), ["column_name", "id"], "anti")
    return orphans.select(*references.columns).withColumnRenamed("id", "missing_id")


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Find banner, campaign and user IDs with no dimension row. Facts are aggregated by ID before the join."""
    return _find_orphan_keys(Loaded(spark, source))


def id_spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find orphan IDs that differ from a dimension ID only in case or padding, and so can be fixed upstream.

    `likely_id` is the smallest matching dimension ID, and `candidates` is the number of matches.
    """
    loaded = Loaded(spark, source)

    def normalize_id(column: str) -> Column:
        return F.lower(F.trim(column)).alias("folded")

    candidates = (
        _dimension_ids(loaded)
        .groupBy("column_name", normalize_id("id"))
        .agg(F.min("id").alias("likely_id"), F.count("*").alias("candidates"))
    )
    return (
        _find_orphan_keys(loaded)
        .select("*", normalize_id("missing_id"))
        .join(candidates, ["column_name", "folded"])
        .select(
            "table_name",
            "column_name",
            "missing_id",
            "fact_rows",
            "likely_id",
            "candidates",
        )
    )


def reconcile_campaign_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile raw impression counts by campaign: dropped for a null user ID, dropped as duplicates, or loaded."""
    loaded = Loaded(spark, folder)
    raw_counts = (
        read_feed(spark, folder, IMPRESSIONS.feed)
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count_if(F.col("user_id").isNull()).alias("without_user"),
        )
    )
    campaigns = loaded.records(CAMPAIGNS).select(
        "campaign_id", F.col("campaign_id").isNotNull().alias("listed")
    )
    return (
        union_all(
            [raw_counts, campaign_totals(loaded.impressions("campaign_id")), campaigns]
        )
        .groupBy("campaign_id")
        .agg(
            (F.count_if("listed") > 0).alias("listed"),
            *totals("raw_rows", "without_user"),
            (total("raw_rows") - total("without_user") - total("impressions")).alias(
                "repeats_dropped"
            ),
            *totals("impressions", "clicks"),
        )
    )
