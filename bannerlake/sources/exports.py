"""Validate and parse CSV exports of varying quality.

Each file has its own header, so header validation and column alignment are implemented as row-level expressions.
"""

import json
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.functions import csv_text
from bannerlake.sources.export_files import ExportFiles, read_export_files
from bannerlake.sources.headers import clean_header_value
from bannerlake.sizing import size_tasks_for
from bannerlake.tables import IMPRESSIONS, TABLES, Table
from bannerlake.workspace import new_folder, save

log = logging.getLogger(__name__)

# Spark cannot split a Parquet row group across tasks, so keep row groups small regardless of export size.
RECORDS_PER_GROUP = 100_000

_VALUE_COLUMNS = [
    f"value_{position}"
    for position in range(max(len(table.fields) for table in TABLES))
]
_REJECTION_COLUMNS = ("file_id", "file_name", "received_at", "reason")


def _feed_metadata() -> Column:
    """Look up feed metadata by the row's file name, returning null for an unknown name."""
    feeds = {
        table.file_name: {
            "table_name": table.name,
            "columns": table.field_names,
            "required": table.required_names,
            "headers": table.header_names,
        }
        for table in TABLES
    }
    fields_ddl = "table_name: string, columns: array<string>, required: array<string>, headers: map<string, string>"
    return F.from_json(F.lit(json.dumps(feeds)), f"map<string, struct<{fields_ddl}>>")[
        F.col("file_name")
    ]


def _column_name(raw_name: Column) -> Column:
    """Map a raw header to its target column name using the row's `feed` metadata."""
    return F.col("feed.headers")[F.lower(clean_header_value(raw_name))]


def inspect_headers(files: DataFrame) -> DataFrame:
    """Validate each file's `header` against its feed's schema.

    Adds `table_name`, the zero-based `positions` of the table's columns in the file, the arrays
    `unknown_headers`, `repeated_columns`, `missing_required` and `missing_optional`, an
    `accepted` flag, and the rejection `reason`.
    """
    mapped_names = F.col("named")
    duplicates = F.filter(
        mapped_names,
        lambda name, position: F.array_position(mapped_names, name) <= position,
    )
    violations = {
        "unknown_headers": F.filter(
            "header", lambda _, position: F.get(mapped_names, position).isNull()
        ),
        "repeated_columns": F.array_distinct(duplicates),
        "missing_required": F.array_except("feed.required", mapped_names),
    }
    error_messages = [
        F.when(
            F.array_size(check) > 0,
            F.concat(F.lit(f"{check.replace('_', ' ')}: "), F.to_json(check)),
        )
        for check in violations
    ]
    reason = F.when(F.col("table_name").isNull(), "unknown file name").otherwise(
        F.concat_ws("; ", *error_messages)
    )
    return (
        files.withColumn("feed", _feed_metadata())
        .withColumn("named", F.transform("header", _column_name))
        .select(
            *files.columns,
            "feed.table_name",
            F.transform(
                "feed.columns",
                lambda name: F.array_position(mapped_names, name).cast("int") - 1,
            ).alias("positions"),
            *(names.alias(check) for check, names in violations.items()),
            F.array_except(
                "feed.columns", F.concat("feed.required", mapped_names)
            ).alias("missing_optional"),
        )
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason") == "")
    )


def split_records(
    exports: ExportFiles,
    inspected_files: DataFrame,
    *file_columns: str,
    mention_refused: bool = False,
) -> DataFrame:
    """Return the records of all accepted files: `file_columns`, `table_name`, then the values in table column order.

    All six feeds are parsed in one pass; use `feed_records` to select one and name its columns.
    With `mention_refused`, each rejected file produces one placeholder row with null values.
    """
    values = [
        csv_text.get_field(F.col("fields"), F.get("positions", position)).alias(
            column_name
        )
        for position, column_name in enumerate(_VALUE_COLUMNS)
    ]
    records = exports.records(
        inspected_files,
        [*file_columns, "table_name", "positions"],
        "accepted",
        mention_refused,
    )
    return records.select(*file_columns, "table_name", *values)


def feed_records(records: DataFrame, table: Table) -> DataFrame:
    """Filter the output of `split_records` to one table and apply its column names. Values remain strings."""
    table_records = records.filter(F.col("table_name") == table.name)
    return table_records.withColumnsRenamed(
        dict(zip(_VALUE_COLUMNS, table.field_names))
    ).drop("table_name", *_VALUE_COLUMNS)


def get_rejected_files(inspected_files: DataFrame) -> DataFrame:
    """Return the files that failed header validation."""
    # Spark would push a plain filter below the validation projections and evaluate each of them many times.
    return inspected_files.withColumn(
        "reason", F.explode(F.when(~F.col("accepted"), F.array("reason")))
    )


def write_rejection_report(rejected_files: DataFrame, path: str | None = None) -> None:
    """Write rejected files' IDs, names and reasons to a new table at `path`, by default in the shared folder."""
    path = path or new_folder(rejected_files.sparkSession, "refused-files")
    rejected_files.select(*_REJECTION_COLUMNS).write.parquet(path)
    log.info("Refused export files are listed with their reasons in %s", path)


def unpack_exports(
    spark: SparkSession, folder: str, refusals_path: str | None = None
) -> DataFrame:
    """Materialize `split_records` for all exports and report rejected files.

    Each table load can then read its records in small tasks. The exports are scanned only once
    because rejections are written alongside the records, with a null `table_name`.
    """
    exports = read_export_files(spark, folder)
    is_accepted = F.col("accepted")
    table_name = F.col("table_name")
    files = inspect_headers(exports.files).withColumns(
        {
            "table_name": F.when(is_accepted, table_name),
            "refusal": F.when(~is_accepted, F.struct(*_REJECTION_COLUMNS)),
        }
    )
    records = split_records(exports, files, "refusal", mention_refused=True)
    path = new_folder(spark, "export-records")
    # Partitioning by table would make each task sort its entire export. Rely on row group skipping instead.
    materialized_df = save(records, path, rows_per_group=RECORDS_PER_GROUP)
    size_tasks_for(spark, path)
    write_rejection_report(
        materialized_df.filter(table_name.isNull()).select("refusal.*"), refusals_path
    )
    return materialized_df.filter(table_name.isNotNull()).drop("refusal")


def read_csv_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per exported value, with its file ID, record number and field number.

    As in a table load, short records are padded with nulls and fields beyond the header are dropped.
    """
    exports = read_export_files(spark, folder)
    return (
        exports.records(
            exports.files.withColumn("width", F.array_size("header")),
            ["file_id", "width"],
        )
        .withColumn("field_no", F.explode(F.sequence(F.lit(1), "width")))
        .withColumn(
            "field_value", csv_text.get_field(F.col("fields"), F.col("field_no") - 1)
        )
        .select("file_id", F.col("record_no").cast("long"), "field_no", "field_value")
    )


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw name, normalized name and target column (if any) of every export header field."""
    raw_name = F.nullif(F.col("name"), F.lit(""))
    return (
        read_export_files(spark, folder)
        .files.withColumn("feed", _feed_metadata())
        .select(
            "file_id", "feed", F.posexplode_outer("header").alias("position", "name")
        )
        .filter(F.col("position").isNotNull())
        .select(
            "file_id",
            (F.col("position") + 1).alias("field_no"),
            raw_name.alias("raw_name"),
            clean_header_value(raw_name).alias("clean_name"),
            _column_name(raw_name).alias("column_name"),
        )
    )


def check_export_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each export passes validation, with counts of its unknown, duplicate and missing columns."""
    counts = [
        F.when(F.col("table_name").isNotNull(), F.array_size(check)).alias(check)
        for check in (
            "unknown_headers",
            "repeated_columns",
            "missing_required",
            "missing_optional",
        )
    ]
    inspected_files = inspect_headers(read_export_files(spark, folder).files)
    return inspected_files.select("file_id", "table_name", *counts, "accepted")


def align_export_records(
    spark: SparkSession,
    folder: str,
    table: Table = IMPRESSIONS,
    refusals_path: str | None = None,
) -> DataFrame:
    """Combine a feed's files into one DataFrame of raw strings, regardless of header spelling and order.

    Files that do not match the table's schema are skipped and reported at `refusals_path`.
    """
    exports = read_export_files(spark, folder, table.file_name)
    inspected_files = inspect_headers(exports.files)
    write_rejection_report(get_rejected_files(inspected_files), refusals_path)
    return feed_records(split_records(exports, inspected_files, "file_id"), table)
