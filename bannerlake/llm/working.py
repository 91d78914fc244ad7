"""Scratch tables in shared storage. Each checkpoints an operator phase, so executor loss recomputes only that phase."""

from pyspark.sql import DataFrame, SparkSession

from bannerlake.files import HadoopFileSystem
from bannerlake.workspace import new_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchTables:
    """Intermediate tables for a single operator run, stored in a new dedicated directory."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_folder(spark, purpose)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back. Its shuffle files are cleaned up immediately after the write."""
        path = f"{self._folder}/{name}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path, compression="zstd")
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        return self._spark.read.schema(df.schema).parquet(path)

    def discard(self, *names: str) -> None:
        """Delete the named tables to free storage. They must not be read afterwards."""
        for name in names:
            HadoopFileSystem(self._spark).remove_own(f"{self._folder}/{name}")
