"""Read the feeds and exports in an input folder as file streams.

A Parquet directory that uses the target column names is streamed directly. Any other input, such as CSV, goes through
a staging area (`Inbox`): each run first copies the files added since the last run, applying the target column names.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bannerlake.files import (
    FILE_LISTING_SCHEMA,
    HadoopFileSystem,
    list_files,
    literally,
)
from bannerlake.sinks.day_tables import BatchLog
from bannerlake.sizing import size_tasks_for
from bannerlake.sources.csv_files import read_csv_files
from bannerlake.sources.export_files import (
    EXPORT_FILES,
    EXPORT_SCHEMA,
    list_landing_files,
)
from bannerlake.sources.feeds import feed_path, parquet_path, read_parquet_files
from bannerlake.sources.headers import HeaderError
from bannerlake.tables import Table

# Each micro-batch reads all available input, up to this many bytes.
BATCH_BYTES = 4 << 30
# Split a single-file input into roughly this many batches to limit the work lost in a crash.
SINGLE_FILE_BATCHES = 3
MIN_ROWS_PER_TASK = 40_000

FileReader = Callable[[list[str]], DataFrame]


def _stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d", recursiveFileLookup=True
    )


def _read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    size_tasks_for(spark, path)
    return _stream_reader(spark, batch_bytes).schema(schema).parquet(literally(path))


class Inbox:
    """Staging area that copies each input file exactly once. An overwritten file is treated as a new file.

    Each batch's file list is logged before its rows are written, so an interrupted copy can be retried.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._noted = BatchLog(spark, f"{location}/files", FILE_LISTING_SCHEMA)
        self.rows = BatchLog(spark, f"{location}/rows", schema)

    def _rows_per_piece(self, df: DataFrame) -> int:
        """Return the rows per staged file for a single-file input.

        Targets one file per core in each batch, provided there are enough rows.
        """
        rows_per_batch = df.count() / SINGLE_FILE_BATCHES
        files_per_batch = min(
            rows_per_batch // MIN_ROWS_PER_TASK,
            self._spark.sparkContext.defaultParallelism,
        )
        return math.ceil(rows_per_batch / max(files_per_batch, 1))

    def _copy_noted(self, read_files: FileReader, split_output: bool) -> None:
        batch_id = self._noted.last_batch()
        if batch_id > self.rows.last_batch():
            df = read_files(
                [file.path for file in self._noted.batch(batch_id).collect()]
            )
            self.rows.put(batch_id, df, self._rows_per_piece(df) if split_output else 0)

    def stream(self, path: str, read_files: FileReader, batch_bytes: int) -> DataFrame:
        """Stage new files from `path` (a file or directory) and return a stream of the staged rows."""
        is_single_file = not HadoopFileSystem(self._spark).is_folder(path)
        self._copy_noted(read_files, is_single_file)
        new_files = list_files(self._spark, [path], recursive=True).subtract(
            self._noted.finished()
        )
        if not new_files.isEmpty():
            self._noted.append(self._noted.last_batch() + 1, new_files)
            self._copy_noted(read_files, is_single_file)
        if is_single_file:
            staged_files = list_files(self._spark, [self.rows.path], recursive=True)
            total_bytes, max_file_bytes = staged_files.agg(
                F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
            ).first()
            batch_bytes = min(
                batch_bytes,
                1 + total_bytes // SINGLE_FILE_BATCHES + max_file_bytes // 2,
            )
        return _read_parquet_stream(
            self._spark, self.rows.path, self._schema, batch_bytes
        )


def _can_stream_directly(
    spark: SparkSession, path: str, schema: StructType, inbox_path: str
) -> bool:
    """Return whether `path` is a Parquet directory that needs no staging. Later runs reuse the first run's decision."""
    fs = HadoopFileSystem(spark)
    is_compatible = path.endswith(".parquet") and fs.is_folder(path)
    if is_compatible and list_files(spark, [path], recursive=True).inputFiles():
        source_df = spark.read.parquet(
            literally(path), mergeSchema=True, recursiveFileLookup=True
        )
        is_compatible = set(source_df.dtypes) <= {
            (field.name, field.dataType.simpleString()) for field in schema
        }
    fs.write_note(f"{inbox_path}/watched.json", is_compatible)
    stream_directly = fs.read_note(f"{inbox_path}/watched.json")
    if stream_directly and not is_compatible:
        raise HeaderError(
            f"{path} is watched in place, so all its files must use the stored column names and types."
        )
    return stream_directly


def feed_stream(
    spark: SparkSession, folder: str, table: Table, inboxes: str, batch_bytes: int
) -> DataFrame:
    """Read a table's feed as a stream of raw string columns."""
    path = feed_path(spark, folder, table.feed)
    inbox_path = f"{inboxes}/{table.feed}"
    if _can_stream_directly(spark, path, table.raw_schema, inbox_path):
        return _read_parquet_stream(spark, path, table.raw_schema, batch_bytes)
    read_files = read_parquet_files if path.endswith(".parquet") else read_csv_files
    return Inbox(spark, inbox_path, table.raw_schema).stream(
        path, lambda paths: read_files(spark, paths, table), batch_bytes
    )


def export_stream(
    spark: SparkSession, folder: str, inboxes: str, batch_bytes: int
) -> DataFrame:
    """Stream CSV exports, one row per file, from `export_files/` if it exists or otherwise from the export table."""
    landing_dir = f"{folder}/{EXPORT_FILES}"
    if HadoopFileSystem(spark).is_folder(landing_dir):
        return list_landing_files(_stream_reader(spark, batch_bytes), landing_dir)
    path = parquet_path(folder, EXPORT_FILES)
    inbox_path = f"{inboxes}/{EXPORT_FILES}"
    if _can_stream_directly(spark, path, EXPORT_SCHEMA, inbox_path):
        return _read_parquet_stream(spark, path, EXPORT_SCHEMA, batch_bytes)
    inbox = Inbox(spark, inbox_path, EXPORT_SCHEMA)

    def read_new_exports(paths: list[str]) -> DataFrame:
        exports = spark.read.schema(EXPORT_SCHEMA).parquet(*map(literally, paths))
        return exports.join(inbox.rows.finished(), "file_id", "anti")

    return inbox.stream(path, read_new_exports, batch_bytes)
