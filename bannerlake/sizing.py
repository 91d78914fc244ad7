"""Task sizing for large inputs.

Spark sizes tasks by compressed bytes, but a 10-byte fact row in Parquet takes about 200 bytes in a sort or
a hash table. With Spark's defaults, a task would hold gigabytes in memory or spill them to disk.
"""

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.files import HadoopFileSystem, list_files

AUTO_SIZE_TASKS_KEY = "spark.bannerlake.sizeTasks"
TASK_BYTES = 16 << 20
INPUT_BYTES_PER_SHUFFLE_TASK = 4 << 20
MAX_SHUFFLE_PARTITIONS = 32_768
MOST_SCAN_TASK_ROWS = 3_000_000
# Size of a fact row as uncompressed text, relative to its size in Parquet.
TEXT_EXPANSION_FACTOR = 8

_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AQE_COALESCE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
# Up to this many partitions, Spark writes shuffle files directly. Above it, each task buffers its rows in memory first.
_BYPASS_MERGE_THRESHOLD = 200


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark size setting, such as `10MB`, in bytes."""
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _get_shuffle_partitions_key(spark: SparkSession) -> str:
    """Return the config key for the shuffle partition count. `initialPartitionNum` requires AQE coalescing."""
    coalescing_enabled = all(
        spark.conf.get(key).lower() != "false" for key in _AQE_COALESCE_KEYS
    )
    return _INITIAL_PARTITIONS_KEY if coalescing_enabled else _SHUFFLE_PARTITIONS_KEY


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing. Stages that fan out rows need the full count."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
        int(spark.conf.get(_INITIAL_PARTITIONS_KEY, "1")),
    )


def _is_auto_sizing_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(AUTO_SIZE_TASKS_KEY, "true").lower() != "false"


def size_tasks_for(spark: SparkSession, *paths: str, expansion: int = 1) -> None:
    """Tune Spark so that large input at `paths` gets more tasks, not larger ones. No-op if it fits in two tasks.

    `expansion` is the input's size relative to its Parquet equivalent. Evaluation is lazy, so the settings stay
    in the session. Task sizes only ever decrease, and nothing changes if `AUTO_SIZE_TASKS_KEY` is set to false.
    """
    if not _is_auto_sizing_enabled(spark):
        return
    parquet_bytes = sum(map(HadoopFileSystem(spark).size, paths)) / expansion
    if parquet_bytes <= 2 * TASK_BYTES:
        return
    for key in _PARTITION_SIZE_KEYS:
        spark.conf.set(key, min(get_conf_bytes(spark, key), TASK_BYTES))
    target_partitions = min(
        math.ceil(parquet_bytes / INPUT_BYTES_PER_SHUFFLE_TASK), MAX_SHUFFLE_PARTITIONS
    )
    spark.conf.set(
        _get_shuffle_partitions_key(spark),
        max(get_shuffle_partitions(spark), target_partitions),
    )


def _exceeds_task_row_limit(scan_df: DataFrame, path: str) -> bool:
    """Return whether any scan task has too many rows. The count reads no columns and runs only if a file is large."""
    spark = scan_df.sparkSession
    if HadoopFileSystem(spark).size(path) <= 2 * TASK_BYTES:
        return False
    if (
        not list_files(spark, [path], recursive=True)
        .filter(F.col("length") > 2 * TASK_BYTES)
        .count()
    ):
        return False
    task_counts_df = (
        scan_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    return not task_counts_df.filter(F.col("count") > MOST_SCAN_TASK_ROWS).isEmpty()


def repartition_if_oversized(scan_df: DataFrame, path: str) -> DataFrame:
    """Repartition a scan of the Parquet data at `path` if its row groups are too large for a task.

    No setting can split a row group, and a typical 128 MB one holds over ten million fact rows. The scan task then
    only feeds a shuffle, whose partitions Spark splits or coalesces to the size set by `size_tasks_for`.
    """
    if not (
        _is_auto_sizing_enabled(scan_df.sparkSession)
        and _exceeds_task_row_limit(scan_df, path)
    ):
        return scan_df
    # Without a partitioning key, Spark would sort the whole row group to make the shuffle deterministic.
    indexed_df = scan_df.withColumn("_row", F.col("_metadata.row_index"))
    return indexed_df.hint("rebalance", _BYPASS_MERGE_THRESHOLD, "_row").drop("_row")
