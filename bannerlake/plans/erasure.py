"""Erase former subscribers from a store's current tables and from all retained snapshots."""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bannerlake.defaults import RUN_DATE
from bannerlake.functions.measures import total
from bannerlake.operators.campaign_metrics import campaign_totals
from bannerlake.operators.cleaning import clean_feed
from bannerlake.operators.joins import LookupTable, sifted, union_all
from bannerlake.plans.late_impressions import store_campaign_metrics
from bannerlake.plans.layout import store_facts
from bannerlake.plans.loaded import Loaded
from bannerlake.plans.mart import MART
from bannerlake.plans.refresh import stored_clicks
from bannerlake.plans.staging import to_stored_schema, overwrite_table
from bannerlake.plans.users import ACTIVITY_SUMMARY, QUARANTINE, USER_HISTORY
from bannerlake.sinks.catalog import CatalogStore
from bannerlake.sinks.day_tables import DayTable, collect_partitions
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import CAMPAIGNS, FACTS, IMPRESSIONS, USERS, Table
from bannerlake.workspace import checkpoint, run_concurrently, create_local_df

_DERIVED_TABLES = (MART, ACTIVITY_SUMMARY, USER_HISTORY, QUARANTINE)


@dataclass(frozen=True)
class ErasureCandidates:
    """The result of scanning the table snapshot at `path` for the users to erase.

    `suspects` holds the ID and partition of each matching row, plus a few false positives from the prefilter.
    """

    path: str
    suspects: DataFrame
    partitions: set[str]
    all_rows: int
    rows_found: int
    users_found: int


def _find_erasure_candidates(
    snapshot: DayTable, users: LookupTable
) -> ErasureCandidates:
    """Find the users' rows in one scan of the IDs. A prefilter drops nearly all other rows before the shuffle."""
    partition_columns = snapshot.layout.partition_by
    # Count rows in the stage that writes the checkpoint, so retried tasks are not double-counted.
    scan_metrics = Observation()
    ids = (
        snapshot.read()
        .select(*users.key, *partition_columns)
        .observe(scan_metrics, F.count("*").alias("rows"))
    )
    candidates = checkpoint(sifted(ids, users.table, users.key)[0])
    matched = checkpoint(users.attach(candidates, "semi"))
    counts = matched.agg(F.count("*"), F.count_distinct(*users.key)).first()
    return ErasureCandidates(
        snapshot.path,
        candidates,
        collect_partitions(matched, partition_columns),
        scan_metrics.get["rows"],
        *counts
    )


def erase_users_from_table(
    store: CatalogStore,
    table: Table,
    users: LookupTable,
    precomputed: ErasureCandidates | None = None,
) -> None:
    """Delete the users' rows from every snapshot of a table, rewriting only the affected partitions.

    The snapshot covered by the `precomputed` candidates is not searched again.
    """
    prefilter = partial(sifted, wanted=users.table, key=users.key)
    for snapshot in store.all_copies(table):
        candidates = (
            precomputed
            if precomputed and precomputed.path == snapshot.path
            else _find_erasure_candidates(snapshot, users)
        )
        snapshot.revise(
            candidates.partitions,
            partial(users.attach, how="anti", keys_like=candidates.suspects),
            sieve=prefilter,
        )
    if store.was_loaded(table):
        store.announce_change(table)


def _initial_load(
    spark: SparkSession, folder: str, campaigns: DataFrame, run_date: date
) -> CatalogStore:
    store = store_facts(CatalogStore.empty(spark), folder, *FACTS, run_date=run_date)
    overwrite_table(
        store,
        USERS,
        to_stored_schema(Loaded(spark, folder).profiles(), USERS, run_date),
    )
    store_campaign_metrics(
        store, campaigns, campaign_totals(store.read(IMPRESSIONS)), run_date
    )
    return store


def _count_changed_campaigns(before: DataFrame, after: DataFrame) -> DataFrame:
    remaining = after.select("campaign_id", F.col("impressions").alias("remaining"))
    changed_count = F.count_if(F.col("impressions") != F.col("remaining"))
    return before.join(remaining, "campaign_id", "left").agg(
        F.lit(CAMPAIGNS.name), F.count("*"), changed_count, F.lit(0)
    )


def _count_remaining_rows(
    store: CatalogStore, table: Table, totals: DataFrame
) -> DataFrame:
    """Count a table's rows and clicks. For impressions, reuse `totals`, which covers all rows regardless of campaign."""
    if table is IMPRESSIONS:
        counts = totals.agg(F.lit(table.name), total("impressions"), total("clicks"))
    else:
        counts = store.read(table).agg(
            F.lit(table.name), F.count("*"), stored_clicks(table)
        )
    return counts.toDF("table_name", "rows_after", "clicks_after")


def erase_former_users(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2024, 3, 1),
    run_date: date = RUN_DATE,
    store: CatalogStore | None = None,
) -> DataFrame:
    """Erase subscribers whose contract ended before `cutoff`, recompute campaign metrics, and return an audit report.

    Unrounded budgets come from the folder's campaign feed. If no `store` is given, one is first loaded from the
    folder. Profiles identify the users to erase and are deleted last, so rerunning completes an interrupted erasure.
    Raw feeds, streaming tables and exported lists are outside the store and are not modified.
    """
    campaigns = clean_feed(read_feed(spark, folder, CAMPAIGNS.feed), CAMPAIGNS)
    store = store or _initial_load(spark, folder, campaigns, run_date)
    former_users = (
        store.read(USERS).filter(F.col("date_end") < cutoff).select("user_id")
    )
    users = LookupTable(former_users.distinct(), "user_id")
    candidates = dict(
        run_concurrently(
            spark,
            lambda table: (table, _find_erasure_candidates(store.open(table), users)),
            (*FACTS, USERS),
        )
    )
    audit_rows = [
        (table.name, scan.all_rows, scan.rows_found, scan.users_found)
        for table, scan in candidates.items()
    ]

    run_concurrently(
        spark,
        lambda table: erase_users_from_table(
            store, table, users, candidates.get(table)
        ),
        (*FACTS, *_DERIVED_TABLES),
    )
    old_metrics = store.read(CAMPAIGNS)
    totals = checkpoint(campaign_totals(store.read(IMPRESSIONS)))
    store_campaign_metrics(store, campaigns, totals, run_date)
    audit_rows.append(
        _count_changed_campaigns(old_metrics, store.read(CAMPAIGNS)).first()
    )
    erase_users_from_table(store, USERS, users, candidates[USERS])

    erased_counts = create_local_df(
        spark,
        audit_rows,
        "table_name string, rows_before long, rows_affected long, users_erased long",
    )
    remaining_counts = union_all(
        _count_remaining_rows(store, table, totals)
        for table in (*FACTS, USERS, CAMPAIGNS)
    )
    return erased_counts.join(remaining_counts, "table_name").select(
        "table_name",
        "rows_before",
        "rows_affected",
        "rows_after",
        "users_erased",
        "clicks_after",
    )
