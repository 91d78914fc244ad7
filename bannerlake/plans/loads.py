"""Reload one table from its feed.

Each load matches the feed's columns by name, casts and cleans its rows, validates them against the
table's key and constraints, and overwrites the table only if every row passes. It logs its counts and
returns the prepared rows either way, so a rejected load can be inspected. The default store is
the catalog schema `ods`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bannerlake.defaults import RUN_DATE
from bannerlake.plans.loaded import Loaded
from bannerlake.plans.staging import Snapshot, publish_if_valid, stage
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.sinks.store import Store
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import (
    ACTIONS,
    BANNERS,
    CAMPAIGNS,
    IMPRESSIONS,
    INSTALLS,
    USERS,
    Table,
)
from bannerlake.workspace import unique_name


def reload_table(
    store: Store,
    table: Table,
    raw_df: DataFrame,
    run_date: date,
    impressions: DataFrame | None = None,
) -> Snapshot:
    """Stage and audit a feed, publish it if it has no invalid rows, and return the snapshot either way."""
    store.create_tables(table)
    snapshot = stage(
        raw_df,
        table,
        run_date,
        store.snapshot_folder(table, unique_name()),
        impressions,
    )
    publish_if_valid(store, table, snapshot)
    return snapshot


def _load(
    spark: SparkSession, folder: str, table: Table, run_date: date, store: Store | None
) -> DataFrame:
    impressions = (
        Loaded(spark, folder).impressions("campaign_id") if table is CAMPAIGNS else None
    )
    raw_df = read_feed(spark, folder, table.feed)
    return reload_table(
        store or CatalogStore(spark), table, raw_df, run_date, impressions
    ).rows(spark)


def load_impressions(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Reload `fct_banners` with rows that have a user ID, deduplicated by banner, user and timestamp, preferring clicks."""
    return _load(spark, folder, IMPRESSIONS, run_date, store)


def load_installs(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Reload `installs` with all rows that have a user ID, including duplicates."""
    return _load(spark, folder, INSTALLS, run_date, store)


def load_actions(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Reload `fct_actions` with all sessions that have a user ID, leaving action lists unparsed."""
    return _load(spark, folder, ACTIONS, run_date, store)


def load_banners(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Reload `cd_banner`, keeping one entire source row per banner ID. The load is rejected if any ID is null."""
    return _load(spark, folder, BANNERS, run_date, store)


def load_campaigns(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Reload `cd_campaign` with one row per campaign, including its impressions, clicks, CPM and CPC."""
    return _load(spark, folder, CAMPAIGNS, run_date, store)


def load_users(
    spark: SparkSession,
    folder: str,
    run_date: date = RUN_DATE,
    store: Store | None = None,
) -> DataFrame:
    """Reload `cd_user` with rows that have an ID, truncating timestamps to dates. Duplicate IDs fail validation."""
    return _load(spark, folder, USERS, run_date, store)
