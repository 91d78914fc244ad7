"""Base classes for streaming jobs: table and checkpoint locations, and query execution."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from bannerlake.files import HadoopFileSystem, literally
from bannerlake.session import STATE_SETTINGS
from bannerlake.sinks.day_tables import BatchLog
from bannerlake.sizing import get_shuffle_partitions
from bannerlake.streaming.inputs import BATCH_BYTES, export_stream, feed_stream
from bannerlake.tables import Table
from bannerlake.workspace import run_concurrently, new_folder, unique_name

BATCHES_BETWEEN_COMPACTIONS = 24

_stream_start_lock = threading.Lock()


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the state store and shuffle partitions for streams started in this context.

    State is stored on disk unless the session already specifies a state store provider.
    """
    with _stream_start_lock:
        overrides = {
            name: spark.conf.get(name, value) for name, value in STATE_SETTINGS.items()
        }
        overrides["spark.sql.shuffle.partitions"] = str(get_shuffle_partitions(spark))
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `location`. Reuse the location to resume it."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = location or new_folder(spark, type(self).__name__)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into a single streaming DataFrame."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the tables. Must be idempotent, as Spark replays the batch after a failure."""

    def _log(self, name: str, schema: StructType | str) -> BatchLog:
        return BatchLog(self.spark, f"{self.location}/{name}", schema)

    def feeds(
        self, input_dir: str, *tables: Table, batch_bytes: int = BATCH_BYTES
    ) -> list[DataFrame]:
        """Stream each table's feed from `input_dir`, reading at most `batch_bytes` per feed in each micro-batch."""
        read_stream = partial(
            feed_stream,
            self.spark,
            input_dir,
            inboxes=f"{self.location}/inbox",
            batch_bytes=batch_bytes,
        )
        return run_concurrently(self.spark, read_stream, tables)

    def exports(self, input_dir: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream the CSV exports from `input_dir`, reading at most `batch_bytes` per micro-batch."""
        return export_stream(
            self.spark, input_dir, f"{self.location}/inbox", batch_bytes
        )

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a Spark trigger, such as `processingTime="1 hour"`.

        The state store provider and its partition count, which scales with input size, are fixed on the first start.
        """
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        with _state_settings(self.spark):
            return (
                writer.option("checkpointLocation", f"{self.location}/progress")
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run in micro-batches, then stop."""
        query = self.start(*streams, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()


class StatefulJob(StreamJob):
    """A streaming job backed by Spark's state store, so each micro-batch looks up only its own keys.

    There is no watermark because late rows must not be dropped. State therefore grows with the number of keys
    and should be stored in RocksDB, which `start` configures.
    """

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % BATCHES_BETWEEN_COMPACTIONS == 0:
            self.compact(batch_id)
        # Spark commits state only for a fully computed batch, so materialize it even if its rows are already stored.
        # Caching is not enough: a plan that uses the batch twice misses the cache and reruns the stateful operator.
        staging_path = f"{self.location}/batch-{unique_name()}"
        try:
            batch_df.write.parquet(staging_path)
            self.apply(
                self.spark.read.schema(batch_df.schema).parquet(
                    literally(staging_path)
                ),
                batch_id,
            )
        finally:
            HadoopFileSystem(self.spark).remove_own(staging_path)

    @abstractmethod
    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's updates unless they have already been written."""

    def compact(self, batch_id: int) -> None:
        """Compact earlier batches in the logs that are read across batches."""
