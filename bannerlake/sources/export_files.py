"""Read CSV exports from either a table of file contents or files in a landing directory."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bannerlake.files import FILE_LISTING_SCHEMA, HadoopFileSystem, literally
from bannerlake.functions import csv_text
from bannerlake.functions.times import to_utc_time
from bannerlake.operators.joins import LookupTable
from bannerlake.sources.csv_files import DIALECT, read_header_records
from bannerlake.sources.feeds import parquet_path
from bannerlake.workspace import create_local_df

EXPORT_FILES = "export_files"
EXPORT_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("file_name", "string")
    .add("received_at", "timestamp_ntz")
    .add("content", "string")
)


class ExportTable:
    """Exports stored in a table, with each file's full text in `content`. Parsing requires no shuffle.

    `files` has one row per export: `file_id`, `file_name`, `received_at`, `content`, a null `path` and `header`.
    """

    def __init__(self, rows: DataFrame):
        self.files = rows.withColumns(
            {
                "path": F.lit(None).cast("string"),
                "header": csv_text.parse_header(F.col("content")),
            }
        )

    def records(
        self,
        files: DataFrame,
        columns: Sequence[str],
        filter_column: str | None = None,
        emit_placeholders: bool = False,
    ) -> DataFrame:
        """Return one row per CSV record, with the given `columns` of `files`, `record_no` and `fields`.

        If `filter_column` is set, only files where it is true are parsed. With `emit_placeholders`,
        each excluded file produces one row with null `fields`.
        """
        records = F.when(
            F.col(filter_column) if filter_column else F.lit(True),
            csv_text.records(F.col("content")),
        )
        if emit_placeholders:
            null_header_and_record = F.array_repeat(F.lit(None).cast("string"), 2)
            records = records.otherwise(null_header_and_record)
        numbered_df = files.select(
            *columns, F.posexplode(records).alias("record_no", "record")
        ).filter("record_no > 0")
        return numbered_df.select(
            *columns, "record_no", csv_text.fields(F.col("record")).alias("fields")
        )

    def measured(self, files: DataFrame) -> DataFrame:
        """Add each file's record count (`records`) and content hash (`digest`)."""
        return files.withColumns(
            {
                "records": csv_text.count_records(F.col("content")),
                "digest": F.sha2("content", 256),
            }
        )


class LandingFiles:
    """Exports stored as files of any size. Only headers are read up front; Spark's CSV reader scans the rest.

    Has the same interface as `ExportTable`, with `path` populated instead of `content`.
    """

    def __init__(self, listing: DataFrame):
        self._spark = listing.sparkSession
        file_rows = listing.select(
            "file_id", "file_name", "received_at", "path"
        ).collect()
        self._paths = [unquote(file.path) for file in file_rows]
        headers = read_header_records(self._spark, self._paths)
        self._width = 1 + max(
            (header.count(DIALECT["sep"]) for header in headers), default=0
        )
        schema = "file_id long, file_name string, received_at timestamp_ntz, path string, header string"
        files = create_local_df(
            self._spark,
            [(*file, header) for file, header in zip(file_rows, headers)],
            schema,
        )
        header_fields = csv_text.parse_header(F.col("header"))
        self.files = files.withColumns(
            {"content": F.lit(None).cast("string"), "header": header_fields}
        )

    def _scan(self) -> DataFrame:
        """Read each record's `path` and `fields`. Fields are positional, so files with different headers share a scan."""
        field_names = [f"field_{position}" for position in range(self._width)]
        reader = self._spark.read.schema(
            ", ".join(f"{name} string" for name in field_names)
        )
        raw_df = reader.csv(
            list(map(literally, self._paths)), multiLine=True, **DIALECT
        )
        return raw_df.select(
            F.col("_metadata.file_path").alias("path"),
            F.array(*field_names).alias("fields"),
        )

    def records(
        self,
        files: DataFrame,
        columns: Sequence[str],
        filter_column: str | None = None,
        emit_placeholders: bool = False,
    ) -> DataFrame:
        """Return one row per CSV record. See `ExportTable.records`."""
        is_included = F.col(filter_column) if filter_column else F.lit(True)
        file_lookup = LookupTable(
            files.select("path", *columns, is_included.alias("_wanted")), "path"
        )
        records = file_lookup.attach(
            self._scan().withColumn("_place", F.monotonically_increasing_id())
        ).filter("_wanted")
        # The window requires a shuffle, which Spark optimizes away if `record_no` is unused.
        record_no = F.row_number().over(Window.partitionBy("path").orderBy("_place"))
        numbered_df = records.select(*columns, record_no.alias("record_no"), "fields")
        if not emit_placeholders:
            return numbered_df
        return numbered_df.unionByName(
            file_lookup.table.filter("not _wanted").select(*columns),
            allowMissingColumns=True,
        )

    def measured(self, files: DataFrame) -> DataFrame:
        """Add each file's record count (`records`) and a hash of its header and records (`digest`)."""
        checksum = F.sum(F.xxhash64(F.to_json("fields")).cast("decimal(38,0)")).alias(
            "checksum"
        )
        file_stats = (
            self._scan().groupBy("path").agg(F.count("*").alias("records"), checksum)
        )
        digest = F.sha2(F.to_json(F.struct("header", "records", "checksum")), 256)
        return (
            files.join(file_stats, "path", "left")
            .fillna(0, ["records"])
            .withColumn("digest", digest)
            .drop("checksum")
        )


ExportFiles = ExportTable | LandingFiles


def list_landing_files(
    reader: DataFrameReader | DataStreamReader, landing_dir: str
) -> DataFrame:
    """List files recursively without opening them.

    `file_id` is a hash of the path, and `received_at` is the modification time.
    """
    files = reader.load(
        literally(landing_dir),
        "binaryFile",
        f"{FILE_LISTING_SCHEMA}, content binary",
        recursiveFileLookup=True,
    )
    return files.select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_name").alias("file_name"),
        to_utc_time(F.col("_metadata.file_modification_time")).alias("received_at"),
        F.col("_metadata.file_path").alias("path"),
    )


def export_files(rows: DataFrame) -> ExportFiles:
    """The exports behind rows of the export table, or behind a listing of dropped files."""
    return ExportTable(rows) if "content" in rows.columns else LandingFiles(rows)


def read_export_files(
    spark: SparkSession, folder: str, file_name: str | None = None
) -> ExportFiles:
    """Read exports from `export_files/`, falling back to `export_files.parquet`. Optionally filter by `file_name`."""
    if HadoopFileSystem(spark).is_folder(f"{folder}/{EXPORT_FILES}"):
        files = list_landing_files(spark.read, f"{folder}/{EXPORT_FILES}")
    else:
        files = spark.read.schema(EXPORT_SCHEMA).parquet(
            literally(parquet_path(folder, EXPORT_FILES))
        )
    return export_files(
        files.filter(F.col("file_name") == file_name) if file_name else files
    )
