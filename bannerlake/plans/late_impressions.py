"""Merge late-arriving impressions incrementally, processing only the affected days.

Duplicates of an impression share a timestamp and therefore a day, so each day can be processed independently.
All jobs here modify the same `fct_banners` table that a refresh loads and reports read, and can run in any
order. If the store has no impressions yet, they are first loaded from the folder's regular feed.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import NEXT_RUN_DATE, RUN_DATE
from bannerlake.files import fingerprint_inputs
from bannerlake.functions import measures
from bannerlake.operators.campaign_metrics import (
    TOTALS_SCHEMA,
    apply_changes_to_totals,
    campaign_totals,
    with_metrics,
)
from bannerlake.operators.cleaning import clean_feed, resolve_repeats, usable_records
from bannerlake.operators.dedup import compute_dedup_changes
from bannerlake.operators.joins import sifted
from bannerlake.plans.layout import store_facts
from bannerlake.plans.refresh import folder_feeds, stage_all
from bannerlake.plans.staging import Snapshot, to_stored_schema, overwrite_table
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.sinks.day_tables import (
    EVENT_DAY,
    BatchLog,
    DayTable,
    collect_partitions,
    with_event_day,
)
from bannerlake.sinks.snapshots import (
    get_table_layout,
    open_snapshot,
    with_layout_columns,
)
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import (
    CAMPAIGNS,
    IMPRESSIONS,
    LATE_IMPRESSIONS_FEED,
    NEXT_CAMPAIGNS_FEED,
    PROCESSING_DATE,
    TABLES,
)
from bannerlake.workspace import checkpoint, unique_name

_DELTA_COLUMNS = {"impressions_change": "impressions", "clicks_change": "clicks"}


def daily_totals(impressions: DataFrame, run_date: date) -> DataFrame:
    """Aggregate impressions and clicks by day and campaign."""
    totals = impressions.groupBy(EVENT_DAY, "campaign_id").agg(
        measures.impressions(), measures.clicks()
    )
    return totals.withColumn(PROCESSING_DATE, F.lit(run_date))


def _totals_log_for_change(impressions: DayTable, change_id: str | None) -> BatchLog:
    """Return the log of campaign totals after a change to the impressions. They are stored once, as batch 0."""
    schema = ", ".join([TOTALS_SCHEMA, *(f"{name} long" for name in _DELTA_COLUMNS)])
    return BatchLog(
        impressions.spark,
        impressions.beside(f"campaign_totals/{change_id or 'load'}"),
        schema,
    )


def _get_current_totals(impressions: DayTable) -> DataFrame:
    """Return the stored campaign totals, recomputing them first if the last change did not update them."""
    totals_log = _totals_log_for_change(impressions, impressions.last_change)
    if totals_log.last_batch() < 0:
        zero_deltas = dict.fromkeys(_DELTA_COLUMNS, F.lit(0).cast("long"))
        totals_log.append(
            0, campaign_totals(impressions.read()).withColumns(zero_deltas)
        )
    return totals_log.finished()


class Delivery:
    """A batch of late-arriving impressions, identified by a fingerprint of its files so it is applied only once.

    A merge uses the rows several times, so they are read and cast once, then checkpointed to the shared folder.
    """

    def __init__(self, raw_df: DataFrame, run_date: date):
        self.name = f"delivery-{fingerprint_inputs(raw_df)}"
        self.run_date = run_date
        df = with_layout_columns(
            to_stored_schema(
                usable_records(raw_df, IMPRESSIONS), IMPRESSIONS, run_date
            ),
            IMPRESSIONS,
        )
        self.rows = checkpoint(df)
        self.partitions = collect_partitions(
            self.rows, get_table_layout(IMPRESSIONS).partition_by
        )

    def merge_into(self, store: CatalogStore) -> None:
        """Upsert the impressions idempotently, replacing stored rows that rank lower in deduplication.

        The processing date is the final tiebreaker, so a row resent unchanged keeps its original date.
        """

        def upsert(existing: DataFrame) -> DataFrame:
            return resolve_repeats(existing.unionByName(self.rows), IMPRESSIONS)

        prefilter = partial(sifted, wanted=self.rows, key=IMPRESSIONS.repeat_key)
        store.open(IMPRESSIONS).revise(self.partitions, upsert, self.name, prefilter)
        store.announce_change(IMPRESSIONS)

    def merge_with_totals(self, store: CatalogStore) -> DataFrame:
        """Merge the delivery and return the updated campaign totals with `impressions_change` and `clicks_change`.

        The totals are written first, while the table still contains the rows that the delivery replaces.
        """
        impressions = store.open(IMPRESSIONS)
        current_totals = _get_current_totals(impressions)
        if impressions.has_applied(self.name):
            return current_totals
        incoming = self.rows.select(
            *IMPRESSIONS.repeat_key, "is_clicked", "campaign_id"
        )
        changes = compute_dedup_changes(
            impressions.read(self.partitions),
            incoming,
            IMPRESSIONS.repeat_key,
            "is_clicked",
        )
        baseline = current_totals.select(
            "campaign_id", F.struct(*_DELTA_COLUMNS.values()).alias("before")
        )
        deltas = {
            name: F.col(metric) - F.zeroifnull(f"before.{metric}")
            for name, metric in _DELTA_COLUMNS.items()
        }
        totals_log = _totals_log_for_change(impressions, self.name)
        totals_log.put(
            0,
            apply_changes_to_totals(current_totals, changes)
            .join(baseline, "campaign_id", "left")
            .withColumns(deltas),
        )
        self.merge_into(store)
        return totals_log.finished()

    def backfill(self, store: CatalogStore, summary: DayTable) -> None:
        """Merge the delivery and rebuild the affected partitions of the daily summary."""
        self.merge_into(store)
        day_partitions = {partition.partition("/")[0] for partition in self.partitions}
        summary.replace_partitions(
            daily_totals(store.open(IMPRESSIONS).read(day_partitions), self.run_date)
        )


def _store_impressions(
    spark: SparkSession, folder: str, store: CatalogStore | None, run_date: date
) -> CatalogStore:
    store = store or CatalogStore.empty(spark)
    if store.was_loaded(IMPRESSIONS):
        return store
    return store_facts(store, folder, IMPRESSIONS, run_date=run_date, count_first=True)


def _read_late_delivery(spark: SparkSession, folder: str, run_date: date) -> Delivery:
    return Delivery(read_feed(spark, folder, LATE_IMPRESSIONS_FEED), run_date)


def store_campaign_metrics(
    store: CatalogStore, campaigns: DataFrame, totals: DataFrame, run_date: date
) -> None:
    """Overwrite `cd_campaign` with cleaned `campaigns` (budgets unrounded) and their `totals`, skipping validation."""
    overwrite_table(
        store,
        CAMPAIGNS,
        to_stored_schema(with_metrics(campaigns, totals), CAMPAIGNS, run_date),
    )


def merge_late_impressions(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = NEXT_RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Merge the folder's late delivery into the stored impressions, and return the whole table."""
    store = _store_impressions(spark, folder, store, first_run_date)
    _read_late_delivery(spark, folder, run_date).merge_into(store)
    return store.read(IMPRESSIONS)


def update_campaign_metrics(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = NEXT_RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Merge the late delivery, store the new campaign export with its metrics, and return them with count deltas.

    A count can decrease, because a corrected record may reassign an impression to another campaign.
    """
    store = _store_impressions(spark, folder, store, first_run_date)
    totals = _read_late_delivery(spark, folder, run_date).merge_with_totals(store)
    campaigns = clean_feed(
        read_feed(spark, folder, NEXT_CAMPAIGNS_FEED), CAMPAIGNS
    ).filter(F.col("campaign_id").isNotNull())
    store_campaign_metrics(store, campaigns, totals, run_date)
    metrics = store.read(CAMPAIGNS).drop("start_date", "end_date", PROCESSING_DATE)
    return metrics.join(
        totals.select("campaign_id", *_DELTA_COLUMNS), "campaign_id", "left"
    ).fillna(0, list(_DELTA_COLUMNS))


def backfill_daily_totals(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = NEXT_RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Backfill the daily campaign summary for the days affected by the late delivery, and return the full summary."""
    store = _store_impressions(spark, folder, store, first_run_date)
    impressions = store.open(IMPRESSIONS)
    schema = f"{EVENT_DAY} date, {TOTALS_SCHEMA}, {PROCESSING_DATE} date"
    summary = DayTable(spark, impressions.beside("daily_totals"), schema)
    summary.fill_once(lambda: daily_totals(impressions.read(), first_run_date))
    _read_late_delivery(spark, folder, run_date).backfill(store, summary)
    return summary.read()


def refresh_merge_report(
    spark: SparkSession,
    folder: str,
    first_run_date: date = RUN_DATE,
    run_date: date = NEXT_RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Reload all six tables, merge the late delivery, and return a report by campaign and day.

    The reload is forced: tables are overwritten even if they fail validation. Each row has the daily counts, the
    number of rows inserted or updated (`merged_rows`), and the campaign's stored impression count, CPM and CPC.
    """

    def persist_totals(impressions: Snapshot) -> DataFrame:
        """Persist the totals next to the staged impressions for the merge to reuse, and return them."""
        return _get_current_totals(open_snapshot(spark, IMPRESSIONS, impressions.path))

    store = store or CatalogStore.empty(spark)
    store.create_tables(*TABLES)
    snapshots = stage_all(
        spark,
        folder_feeds(spark, folder),
        first_run_date,
        store,
        unique_name(),
        persist_totals,
    )
    for table in TABLES:
        store.publish(table, snapshots[table.name].path)
    totals = _read_late_delivery(spark, folder, run_date).merge_with_totals(store)
    store_campaign_metrics(
        store,
        clean_feed(read_feed(spark, folder, CAMPAIGNS.feed), CAMPAIGNS),
        totals,
        run_date,
    )

    merged_rows = F.count_if(F.col(PROCESSING_DATE) == run_date).alias("merged_rows")
    campaigns = store.read(CAMPAIGNS).withColumnRenamed(
        "impressions", "campaign_impressions"
    )
    metrics = campaigns.select(
        "campaign_id", "campaign_impressions", "calculated_cpm", "calculated_cpc"
    )
    return (
        with_event_day(store.read(IMPRESSIONS), IMPRESSIONS.time_column)
        .groupBy("campaign_id", EVENT_DAY)
        .agg(measures.impressions(), measures.clicks(), measures.reach(), merged_rows)
        .join(metrics, "campaign_id", "left")
    )
