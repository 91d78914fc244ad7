"""Fact table lookups that use partition pruning and data skipping to read only the relevant files.

See `sinks.snapshots` for the layout. If a lookup is given an input folder instead of a store, it first
loads the folder's facts into a temporary store.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import RUN_DATE
from bannerlake.functions.times import timestamp_literal
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.plans.loaded import Loaded, Source
from bannerlake.plans.staging import (
    to_stored_schema,
    overwrite_table,
    overwrite_table_prepartitioned,
)
from bannerlake.plans.writers import WriterAllocation
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.sinks.day_tables import EVENT_DAY
from bannerlake.sinks.snapshots import USER_BUCKET, user_bucket, with_layout_columns
from bannerlake.tables import ACTIONS, FACTS, IMPRESSIONS, INSTALLS, Table
from bannerlake.workspace import run_concurrently

# Maps each fact table to its event type and detail column in a user timeline.
_TIMELINE_SOURCES = {
    IMPRESSIONS: ("impression", "banner_id"),
    INSTALLS: ("install", "source"),
    ACTIONS: ("action", "actions"),
}
_TIMELINE_COLUMNS = ("user_id", "kind", "event_time", "detail")


def store_facts(
    store: CatalogStore,
    source: Source,
    *tables: Table,
    run_date: date = RUN_DATE,
    count_first: bool = False,
) -> CatalogStore:
    """Overwrite the given fact tables with the cleaned rows from `source`, skipping validation.

    A table with duplicates is shuffled once for deduplication and again for its layout. If it needs multiple
    writers, `count_first` avoids one shuffle at the cost of an extra scan of the timestamp and user columns.
    """
    loaded = Loaded(store.spark, source)

    def write_table(table: Table) -> None:
        writers = (
            WriterAllocation(loaded.records(table), table)
            if count_first and table.repeat_key
            else None
        )
        if writers and writers.count > 1:
            overwrite_table_prepartitioned(
                store,
                table,
                with_layout_columns(
                    to_stored_schema(writers.resolved_rows(), table, run_date), table
                ),
            )
        else:
            overwrite_table(
                store, table, to_stored_schema(loaded.rows(table), table, run_date)
            )

    run_concurrently(store.spark, write_table, tables)
    return store


def _ensure_fact_store(
    spark: SparkSession, source: Source, *tables: Table
) -> CatalogStore:
    return (
        source
        if isinstance(source, CatalogStore)
        else store_facts(CatalogStore.empty(spark), source, *tables)
    )


def _events(store: CatalogStore) -> DataFrame:
    """Union the three fact tables into a common event schema."""

    def read_events(table: Table) -> DataFrame:
        event_type, detail_column = _TIMELINE_SOURCES[table]
        df = (
            store.open(table)
            .read()
            .withColumnsRenamed(
                {table.time_column: "event_time", detail_column: "detail"}
            )
        )
        labelled = df.withColumns(
            {"table_name": F.lit(table.name), "kind": F.lit(event_type)}
        )
        return labelled.select("table_name", EVENT_DAY, USER_BUCKET, *_TIMELINE_COLUMNS)

    return union_all(run_concurrently(store.spark, read_events, FACTS))


def get_user_timelines(store: CatalogStore, users: DataFrame) -> DataFrame:
    """Return all stored events for any number of users, given as distinct `user_id`s.

    A filter on their buckets, bounded by the fixed bucket count, is pushed down to the scan. Row groups
    without those buckets are skipped, so the amount of data read grows with the number of users.
    """
    user_lookup = LookupTable(users.select("user_id"), "user_id")
    buckets = [
        str(bucket)
        for (bucket,) in user_lookup.table.select(user_bucket()).distinct().collect()
    ]
    bucket_filter = F.expr(f"{USER_BUCKET} IN ({', '.join(buckets) or 'NULL'})")
    return user_lookup.attach(
        _events(store).filter(bucket_filter).select(*_TIMELINE_COLUMNS), "semi"
    )


def layout_fact_tables(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Overwrite the three fact tables and return the row count, user count and time range per table and day.

    Validation is skipped. If the source is the store itself, its tables are summarized without being rewritten.
    """
    store = store or CatalogStore.empty(spark)
    if source is not store:
        store_facts(store, source, *FACTS, run_date=run_date)
    events_by_day = _events(store).groupBy("table_name", EVENT_DAY)
    return events_by_day.agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def lookup_user_timelines(
    spark: SparkSession, source: Source, month: date = date(2024, 5, 1)
) -> DataFrame:
    """Fetch every stored impression, install and session of the users whose contract ended in `month`."""
    churned_users = (
        Loaded(spark, source)
        .profiles()
        .filter(F.trunc("date_end", "month") == month.replace(day=1))
    )
    return get_user_timelines(_ensure_fact_store(spark, source, *FACTS), churned_users)


def lookup_campaign_period(
    spark: SparkSession,
    source: Source,
    campaign_id: str = "C1000",
    start: datetime = datetime(2024, 4, 8),
    end: datetime = datetime(2024, 4, 22),
) -> DataFrame:
    """Fetch one campaign's stored impressions in `[start, end)`, reading only the day partitions in that range."""
    last_day = (end - timedelta.resolution).date()
    days = (
        start.date() + timedelta(days=offset)
        for offset in range((last_day - start.date()).days + 1)
    )
    impressions = (
        _ensure_fact_store(spark, source, IMPRESSIONS)
        .open(IMPRESSIONS)
        .read([f"{EVENT_DAY}={day}" for day in days])
    )
    event_time = F.col("event_timestamp")
    predicate = (
        (F.col("campaign_id") == campaign_id)
        & (event_time >= timestamp_literal(start))
        & (event_time < timestamp_literal(end))
    )
    return impressions.filter(predicate).select(*IMPRESSIONS.field_names)
