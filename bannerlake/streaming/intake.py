"""Streaming jobs that ingest CSV exports. Each file is processed independently, so the jobs are stateless."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bannerlake.functions.measures import totals
from bannerlake.functions.money import EXACT_MONEY
from bannerlake.functions.times import seconds_between
from bannerlake.operators.cleaning import usable_records
from bannerlake.operators.joins import union_all
from bannerlake.sources.export_files import EXPORT_SCHEMA, export_files
from bannerlake.sources.exports import feed_records, inspect_headers, split_records
from bannerlake.streaming.inputs import BATCH_BYTES
from bannerlake.streaming.job import StreamJob
from bannerlake.tables import IMPRESSIONS, MONEY, TABLES, Table
from bannerlake.workspace import cached, run_concurrently

LATE_AFTER = timedelta(hours=24)

_LINEAGE_COLUMNS = ("file_id", "received_at")


def _record_schema(table: Table) -> StructType:
    """Build the schema for typed records, with source file lineage columns and unrounded monetary values."""
    schema = StructType([EXPORT_SCHEMA[name] for name in _LINEAGE_COLUMNS])
    for field in table.fields:
        schema.add(
            field.name, EXACT_MONEY if field.form is MONEY else field.form.stored_type
        )
    return schema


def _parse_records(records: DataFrame, table: Table) -> DataFrame:
    return usable_records(feed_records(records, table), table)


class ExportIngest(StreamJob):
    """Appends accepted files' records to their feed's staging table, quarantines rejected files, and logs both.

    A rejected file is stored with its content if it came from a table, or its path if it came from a landing directory.
    """

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        status_ddl = "file_id long, table_name string, accepted boolean"
        self.staging = {
            table.name: self._log(f"staging/{table.name}", _record_schema(table))
            for table in TABLES
        }
        self.refused = self._log(
            "refused", f"{EXPORT_SCHEMA.toDDL()}, path string, reason string"
        )
        self.intake = self._log(
            "intake", f"{status_ddl}, records long, records_kept long"
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return files

    @staticmethod
    def _intake_entries(files: DataFrame, staged_dfs: list[DataFrame]) -> DataFrame:
        file_ids = union_all(df.select("file_id") for df in staged_dfs)
        staged_counts = file_ids.groupBy("file_id").agg(
            F.count("*").alias("records_kept")
        )
        received_files = files.select("file_id", "table_name", "accepted", "records")
        return received_files.join(staged_counts, "file_id", "left").fillna(
            0, ["records_kept"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        exports = export_files(batch_df)
        with (
            cached(inspect_headers(exports.files)) as files,
            cached(split_records(exports, files, *_LINEAGE_COLUMNS)) as records,
        ):
            staging_outputs = {
                self.staging[table.name]: _parse_records(records, table)
                for table in TABLES
            }
            outputs = staging_outputs | {self.refused: files.filter(~F.col("accepted"))}
            run_concurrently(
                self.spark, lambda sink: sink.append(batch_id, outputs[sink]), outputs
            )
            self.intake.append(
                batch_id,
                self._intake_entries(
                    exports.measured(files), list(staging_outputs.values())
                ),
            )


class LateImpressions(StreamJob):
    """Routes impressions received within 24 hours of the event to `timely`, the rest to `delayed`, and counts them."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location)
        counts_ddl = "on_time long, late long, untimed long"
        self.timely = self._log("timely", _record_schema(IMPRESSIONS))
        self.delayed = self._log("delayed", _record_schema(IMPRESSIONS))
        self._counts = self._log(
            "counts", f"received_day date, {counts_ddl}, max_delay_seconds long"
        )

    @staticmethod
    def _by_day(counts: DataFrame) -> DataFrame:
        max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
        return counts.groupBy("received_day").agg(
            *totals("on_time", "late", "untimed"), max_delay
        )

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.filter(F.col("file_name") == IMPRESSIONS.file_name)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        received_at = F.col("received_at")
        event_time = F.col("event_timestamp")
        is_on_time = F.coalesce(
            received_at <= event_time + F.lit(LATE_AFTER), F.lit(False)
        )
        lateness_columns = {
            "received_day": received_at.cast("date"),
            "on_time": is_on_time.cast("long"),
            "late": (event_time.isNotNull() & ~is_on_time).cast("long"),
            "untimed": event_time.isNull().cast("long"),
            "max_delay_seconds": seconds_between(event_time, received_at),
        }
        exports = export_files(batch_df)
        with cached(
            _parse_records(
                split_records(
                    exports, inspect_headers(exports.files), *_LINEAGE_COLUMNS
                ),
                IMPRESSIONS,
            )
        ) as records:
            outputs = {
                self.timely: records.filter(is_on_time),
                self.delayed: records.filter(~is_on_time),
                self._counts: self._by_day(records.withColumns(lateness_columns)),
            }
            run_concurrently(
                self.spark, lambda sink: sink.append(batch_id, outputs[sink]), outputs
            )

    def monitor(self) -> DataFrame:
        """Return the counts and maximum delay for each arrival date."""
        return self._by_day(self._counts.finished())


def stream_export_ingest(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Ingest each export exactly once, and return the log of each file's validation status and record counts."""
    job = ExportIngest(spark, location)
    job.catch_up(job.exports(folder, batch_bytes))
    return job.intake.finished()


def stream_late_impressions(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Separate on-time exported impressions from late or untimestamped ones, and return counts by arrival date."""
    job = LateImpressions(spark, location)
    job.catch_up(job.exports(folder, batch_bytes))
    return job.monitor()
