"""Parquet tables partitioned by UTC day, which jobs read and update a few partitions at a time."""

import time
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bannerlake.files import HadoopFileSystem, list_files, literally
from bannerlake.workspace import run_concurrently, unique_name

EVENT_DAY = "event_day"
BATCH_ID = "batch_id"

# Partition paths relative to the table root, such as `event_day=2024-03-01`. Use "" for the whole table.
Partitions = Collection[str]
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

# A Bloom filter is capped at 1 MB, which stays selective up to about a million values.
_BLOOM_OPTIONS = {
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.block.row.count.limit": 1_000_000,
}

# Partitions in which most files are below this size are compacted by the next update.
SMALL_FILE_BYTES = 512 << 10

RowSplitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def with_event_day(rows: DataFrame, time_column: str) -> DataFrame:
    """Add the `event_day` partition column, derived from `time_column`."""
    return rows.withColumn(EVENT_DAY, F.col(time_column).cast("date"))


def _partition_path(columns: Sequence[str]) -> Column:
    segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION_VALUE)),
        )
        for name in columns
    )
    return F.concat_ws("/", *segments)


def collect_partitions(rows: DataFrame, columns: Sequence[str]) -> set[str]:
    """Collect the distinct partition paths for `columns`. The result size is bounded by the date range."""
    return {
        partition
        for (partition,) in rows.select(_partition_path(columns)).distinct().collect()
    }


def collect_days(rows: DataFrame, margin: int = 0) -> set[str]:
    """Collect the day partitions in `rows`, plus those within `margin` days of them."""
    date_range = F.sequence(
        F.date_sub(EVENT_DAY, margin), F.date_add(EVENT_DAY, margin)
    )
    days_df = (
        rows.select(EVENT_DAY)
        .distinct()
        .select(F.explode_outer(date_range).alias(EVENT_DAY))
    )
    return collect_partitions(days_df, [EVENT_DAY])


@dataclass(frozen=True)
class Layout:
    """A table's file layout: partitioned by `partition_by`, sorted by `order`, with Bloom filters on `searched`."""

    partition_by: tuple[str, ...] = (EVENT_DAY,)
    order: tuple[str, ...] = ()
    searched: tuple[str, ...] = ()

    @property
    def place_columns(self) -> tuple[str, ...]:
        """The columns used only for the storage layout."""
        return self.partition_by

    def spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition is written as one file and a large one as many."""
        return rows.hint("rebalance", *self.partition_by) if self.partition_by else rows

    def writer(self, rows: DataFrame) -> DataFrameWriter:
        """Return a writer for this layout. Expects rows already rebalanced by `spread`."""
        sorted_df = (
            rows.sortWithinPartitions(*self.partition_by, *self.order)
            if self.order
            else rows
        )
        bloom_filters = {
            f"parquet.bloom.filter.enabled#{name}": True for name in self.searched
        }
        return sorted_df.write.partitionBy(*self.partition_by).options(
            **_BLOOM_OPTIONS, **bloom_filters
        )


class DayTable:
    """A table updated by partition overwrite. It is empty until written, and any Parquet reader can open it.

    Spark overwrites a partition by deleting it and moving new files in, so a crash in between would
    lose data. Each change is therefore staged next to the table and logged first, and opening the table
    completes an interrupted change. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        layout: Layout = Layout(),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.layout = layout
        self._files = HadoopFileSystem(spark)
        self._files.make_folder(path)
        self.last_change: str | None = None
        if latest_change := self._files.read_last_note(self.beside("changes/staged")):
            self._apply(*latest_change)

    def beside(self, name: str) -> str:
        """Return a path in the sidecar directory that holds the table's metadata and summaries."""
        parent, _, table_name = self.path.rstrip("/").rpartition("/")
        return f"{parent}/_{table_name}/{name}"

    def _scan(self, path: str, partitions: Partitions = ("",)) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", path)
        return reader.parquet(
            *(literally(f"{path}/{partition}") for partition in partitions)
        ).select(*self.schema.names)

    def read(self, partitions: Partitions = ("",)) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self._scan(
            self.path,
            [
                name
                for name in sorted(partitions)
                if self._files.exists(f"{self.path}/{name}")
            ],
        )

    def fill_once(self, rows: Callable[[], DataFrame]) -> None:
        """Run the initial load from `rows`, unless it has already completed."""
        if not self.has_applied("first-rows"):
            self.replace_partitions(rows())
            self._mark_applied("first-rows")

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in `rows`, which must not be derived from this table."""
        self._overwrite(self.layout.spread(rows.select(*self.schema.names)))

    def _overwrite(self, rows: DataFrame, max_records_per_file: int = 0) -> None:
        writer = self.layout.writer(rows).options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=max_records_per_file
        )
        writer.parquet(self.path, mode="overwrite")

    def revise(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        change_id: str | None = None,
        sieve: RowSplitter | None = None,
    ) -> None:
        """Rewrite the given leaf `partitions` with `transform`, whose output must stay within those partitions.

        Files in other partitions are untouched. The change is skipped if `change_id` has already been applied.
        If given, `sieve` splits the rows into those passed to `transform` and unchanged ones, which need no shuffle.
        """
        change_id = change_id or unique_name()
        if not partitions or self.has_applied(change_id):
            return
        staging_path = f"{self.path.rstrip('/')}-staged-{unique_name()}"
        self.layout.writer(self._revised(partitions, transform, sieve)).parquet(
            staging_path
        )
        change = [change_id, staging_path, sorted(partitions)]
        self._files.write_note(
            self.beside(f"changes/staged/{time.time_ns()}.json"), change
        )
        self._apply(*change)
        self._files.remove_own(staging_path)

    def _revised(
        self,
        partitions: Partitions,
        transform: Callable[[DataFrame], DataFrame],
        sieve: RowSplitter | None,
    ) -> DataFrame:
        """Return the new contents of the partitions, rebalanced as needed for writing."""
        current_df = self.read(partitions)
        if not sieve:
            return self.layout.spread(transform(current_df).select(*self.schema.names))
        affected_df, unchanged_df = sieve(current_df)
        updated_df = transform(affected_df).select(*self.schema.names)
        if self._is_fragmented(partitions):
            return self.layout.spread(unchanged_df.unionByName(updated_df))
        return unchanged_df.unionByName(self.layout.spread(updated_df))

    def _is_fragmented(self, partitions: Partitions) -> bool:
        partition_dirs = list(
            filter(self._files.exists, (f"{self.path}/{name}" for name in partitions))
        )
        if (
            sum(map(self._files.size, partition_dirs))
            <= len(partition_dirs) * SMALL_FILE_BYTES // 2
        ):
            return True
        files_df = list_files(self.spark, partition_dirs, recursive=True)
        return files_df.agg(
            2 * F.count_if(F.col("length") < SMALL_FILE_BYTES) > F.count("*")
        ).first()[0]

    def has_applied(self, change_id: str) -> bool:
        """Return whether the change has already been applied to the table."""
        return self._files.exists(self.beside(f"changes/applied/{change_id}.json"))

    def _mark_applied(self, change_id: str) -> None:
        self._files.write_note(self.beside(f"changes/applied/{change_id}.json"), True)

    def _apply(self, change_id: str, staging_path: str, partitions: Partitions) -> None:
        if not self.has_applied(change_id):
            self._install(staging_path, partitions)
            self._mark_applied(change_id)
        self.last_change = change_id

    def _install(self, staging_path: str, partitions: Partitions) -> None:
        """Commit staged data, which is already laid out and needs no shuffle. Empty partitions get an empty file."""
        staged_df = self._scan(staging_path)
        self._overwrite(staged_df)
        empty_df = staged_df.drop(*self.layout.partition_by).limit(0)
        empty_partitions = [
            name
            for name in partitions
            if not self._files.exists(f"{staging_path}/{name}")
        ]
        run_concurrently(
            self.spark,
            lambda name: empty_df.write.parquet(
                f"{self.path}/{name}", mode="overwrite"
            ),
            empty_partitions,
        )


class BatchLog(DayTable):
    """A table appended to in numbered batches, and also partitioned by day if its schema has `event_day`.

    Each batch has its own partitions, so retrying it after a crash overwrites any partial
    output. A job that derives batch n from earlier batches therefore gets the same result however
    often it is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        fields = list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
        self.columns = [field.name for field in fields]
        self._sections = [EVENT_DAY] if EVENT_DAY in self.columns else []
        super().__init__(
            spark,
            path,
            StructType(fields).add(BATCH_ID, "long"),
            Layout((*self._sections, BATCH_ID)),
        )

    def append(self, batch_id: int, rows: DataFrame) -> None:
        """Append a batch, unless it has already been committed."""
        if batch_id > self.last_batch():
            self.put(batch_id, rows)

    def put(
        self, batch_id: int, rows: DataFrame, max_records_per_file: int = 0
    ) -> None:
        """Write or overwrite a batch, with at most `max_records_per_file` rows per file (0 for no limit)."""
        batch_df = rows.select(*self.columns, F.lit(batch_id).alias(BATCH_ID))
        self._overwrite(
            self.layout.spread(batch_df) if self._sections else batch_df,
            max_records_per_file,
        )
        self._files.write_note(self.beside(f"batches/{batch_id:019d}.json"), batch_id)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        last_batch_id = self._files.read_last_note(self.beside("batches"))
        return -1 if last_batch_id is None else last_batch_id

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch that has not been compacted."""
        partitions = [""] if self._sections else [f"{BATCH_ID}={batch_id}"]
        return self.read(partitions).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)

    def before(self, batch_id: int, days: Partitions = ("",)) -> DataFrame:
        """Read the batches before `batch_id`, optionally limited to the given day partitions."""
        return self.read(days).filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)

    def finished(self) -> DataFrame:
        """Read all committed batches."""
        return self.before(self.last_batch() + 1)

    def compact(
        self,
        batch_id: int,
        aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Compact each day's batches into one, applying `aggregate` to the rows. Call before appending `batch_id`."""
        partitions = (
            [name for name in self._files.names_in(self.path) if "=" in name]
            if self._sections
            else [""]
        )
        fragmented_partitions = [
            name for name in partitions if len(self._batch_folders(name)) > 1
        ]

        def merge_batches(rows: DataFrame) -> DataFrame:
            return aggregate(
                rows.filter(F.col(BATCH_ID) < batch_id).drop(BATCH_ID)
            ).withColumn(BATCH_ID, F.lit(batch_id - 1))

        if self.last_batch() < batch_id:
            self.revise(fragmented_partitions, merge_batches, f"compaction-{batch_id}")

    def _batch_folders(self, partition: str) -> list[str]:
        return [
            name
            for name in self._files.names_in(f"{self.path}/{partition}")
            if name.startswith(BATCH_ID)
        ]

    def _install(self, staging_path: str, partitions: Partitions) -> None:
        """Commit a compaction by overwriting entire day partitions, including all of their batches."""
        staged_df = self._scan(staging_path)

        def overwrite_partition(name: str) -> None:
            partition_df = staged_df.filter(
                _partition_path(self._sections) == name
            ).drop(*self._sections)
            writer = partition_df.write.partitionBy(BATCH_ID).option(
                "partitionOverwriteMode", "static"
            )
            writer.parquet(f"{self.path}/{name}", mode="overwrite")

        run_concurrently(self.spark, overwrite_partition, partitions)
