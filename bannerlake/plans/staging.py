"""Stage and audit a table's new rows before publishing, so that a bad feed never overwrites valid data.

A feed is scanned once. Its row counts and rule violations are observed while the snapshot is written.
"""

import logging
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bannerlake.files import HadoopFileSystem, fingerprint_inputs
from bannerlake.functions.measures import total
from bannerlake.operators.campaign_metrics import (
    campaign_totals,
    ratio_overflow_conditions,
    with_metrics,
)
from bannerlake.operators.cleaning import is_valid_row, parse_fields
from bannerlake.operators.dedup import keep_best
from bannerlake.operators.rules import any_of, key_faults, row_faults
from bannerlake.sinks.snapshots import (
    get_table_layout,
    open_snapshot,
    read_snapshot,
    with_layout_columns,
)
from bannerlake.sinks.store import Store, retry_once
from bannerlake.tables import CAMPAIGNS, PROCESSING_DATE, TABLES, Table
from bannerlake.workspace import unique_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """Staged rows in a Parquet directory, with their audit metrics.

    `bad_rows` counts each invalid row once, and `faults` holds the number of rows that violate each rule.
    """

    table_name: str
    path: str
    rows_read: int
    rows_with_user: int | None
    rows_prepared: int
    bad_rows: int
    faults: dict[str, int]

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the staged rows, whether or not they were published."""
        table = next(table for table in TABLES if table.name == self.table_name)
        return read_snapshot(spark, table, self.path)

    def __str__(self) -> str:
        user_summary = (
            ""
            if self.rows_with_user is None
            else f", {self.rows_with_user} with a user"
        )
        violation_summary = "".join(
            f"; {rule} in {row_count}" for rule, row_count in self.faults.items()
        )
        return f"{self.table_name}: {self.rows_read} rows read{user_summary}, {self.rows_prepared} prepared{violation_summary}"


def to_stored_schema(
    rows: DataFrame, table: Table, run_date: date, *extra_columns: str
) -> DataFrame:
    """Add the run date and cast typed rows to the stored schema (money to the cent), keeping `extra_columns`."""
    dated_df = rows.withColumn(PROCESSING_DATE, F.lit(run_date))
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in table.stored_schema
        if field.dataType != dated_df.schema[field.name].dataType
    }
    return dated_df.withColumns(casts).select(
        *table.stored_schema.names, *extra_columns
    )


def _deduplicate_with_counts(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse and deduplicate a feed, recording the number of source rows behind each output row.

    Carrying that number lets every metric be computed in the write stage. Metrics observed in an
    earlier stage would be double-counted whenever a lost executor's tasks were rerun.
    """
    parsed_df = parse_fields(raw_df, table)
    if not table.repeat_key:
        return parsed_df.withColumn("copies", F.lit(1))
    return keep_best(
        parsed_df, table.repeat_key, table.highest_wins, copies=F.count("*")
    )


def _write_with_metrics(
    rows: DataFrame, table: Table, faults: dict[str, Column], run_date: date, path: str
) -> Snapshot:
    """Write the rows that pass `is_valid_row`, collecting row-level audit metrics in the same pass."""
    is_valid = is_valid_row(table)
    layout = get_table_layout(table)
    observation = Observation()
    observed_df = layout.spread(with_layout_columns(rows, table)).observe(
        observation,
        total("copies").alias("rows_read"),
        total(F.when(is_valid, F.col("copies"))).alias("rows_with_user"),
        F.count_if(is_valid).alias("rows_prepared"),
        F.count_if(is_valid & any_of(faults.values())).alias("bad_rows"),
        *(
            F.count_if(is_valid & condition).alias(rule)
            for rule, condition in faults.items()
        ),
    )
    layout.writer(
        to_stored_schema(
            observed_df.filter(is_valid), table, run_date, *layout.place_columns
        )
    ).parquet(path)
    metrics = observation.get
    return Snapshot(
        table_name=table.name,
        path=path,
        rows_read=metrics["rows_read"],
        rows_with_user=metrics["rows_with_user"] if table.needs_user else None,
        rows_prepared=metrics["rows_prepared"],
        bad_rows=metrics["bad_rows"],
        faults={rule: metrics[rule] for rule in faults if metrics[rule]},
    )


def _with_key_audit(
    spark: SparkSession, snapshot: Snapshot, key: str, faults: dict[str, Column]
) -> Snapshot:
    """Return the snapshot with duplicate-key violations added to its audit metrics."""
    duplicate_keys_df = key_faults(
        snapshot.rows(spark),
        key,
        F.count_if(~any_of(faults.values())).alias("otherwise_sound"),
    )
    duplicate_row_count, newly_invalid_count = duplicate_keys_df.agg(
        total("row_count"), total("otherwise_sound")
    ).first()
    key_violations = (
        {f"{key} repeated": duplicate_row_count} if duplicate_row_count else {}
    )
    return replace(
        snapshot,
        bad_rows=snapshot.bad_rows + newly_invalid_count,
        faults=snapshot.faults | key_violations,
    )


def stage(
    raw_df: DataFrame,
    table: Table,
    run_date: date,
    staging_dir: str,
    impressions: DataFrame | None = None,
    totals_df: DataFrame | None = None,
) -> Snapshot:
    """Stage a feed as a snapshot under `staging_dir`.

    Campaigns also need the loaded `impressions`, which are aggregated by campaign unless `totals_df` is given too.

    Each attempt writes to a unique path and the audit file is written last, keyed by the run date and the
    fingerprint of the input files. A rerun with the same directory therefore reuses a snapshot
    only if it is complete, was built for that date from the same files, and has not been modified since.
    """
    spark = raw_df.sparkSession
    fs = HadoopFileSystem(spark)
    input_dfs = [raw_df] if impressions is None else [raw_df, impressions]
    audit_path = f"{staging_dir}/audit-{run_date}-{fingerprint_inputs(*input_dfs)}.json"
    if (saved_audit := fs.read_note(audit_path)) and not open_snapshot(
        spark, table, saved_audit["path"]
    ).last_change:
        return Snapshot(**saved_audit)
    prepared_df = _deduplicate_with_counts(raw_df, table)
    faults = row_faults(table)
    if table is CAMPAIGNS:
        prepared_df = with_metrics(
            prepared_df,
            campaign_totals(impressions) if totals_df is None else totals_df,
        )
        faults = faults | ratio_overflow_conditions()

    def write_snapshot(attempt: int) -> Snapshot:
        return _write_with_metrics(
            prepared_df,
            table,
            faults,
            run_date,
            f"{staging_dir}/attempt-{attempt}-{unique_name()}",
        )

    snapshot = retry_once(table.name, write_snapshot)
    if table.primary_key and not table.repeat_key:
        snapshot = _with_key_audit(spark, snapshot, table.primary_key, faults)
    fs.write_note(audit_path, asdict(snapshot))
    return snapshot


def publish_if_valid(store: Store, table: Table, snapshot: Snapshot) -> bool:
    """Replace the table with the snapshot unless it has invalid rows. Log and return whether it was published."""
    if snapshot.bad_rows:
        log.warning("Refused %s", snapshot)
        return False
    store.publish(table, snapshot.path, snapshot.rows_prepared)
    log.info("Loaded %s", snapshot)
    return True


def overwrite_table(store: Store, table: Table, rows: DataFrame) -> None:
    """Overwrite a table, without validation, with rows in its stored schema. They may derive from the table itself."""
    layout_df = with_layout_columns(rows.select(*table.stored_schema.names), table)
    overwrite_table_prepartitioned(
        store, table, get_table_layout(table).spread(layout_df)
    )


def overwrite_table_prepartitioned(store: Store, table: Table, rows: DataFrame) -> None:
    """Like `overwrite_table`, for rows that already have the table's layout columns and partitioning."""
    store.create_tables(table)
    path = f"{store.snapshot_folder(table, unique_name())}/unchecked"
    get_table_layout(table).writer(rows).parquet(path)
    store.publish(table, path)
