"""Scratch storage shared by all executors, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16

_shared_folder_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; a temporary one only on a single machine without that setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _shared_folder_lock:
        if not sc.getCheckpointDir():
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="bannerlake-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def unique_name() -> str:
    """Generate a unique name for use in directory names and SQL identifiers."""
    return uuid.uuid4().hex[:16]


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/bannerlake/{prefix}-{unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute aggregate `metrics` in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def save(
    rows: DataFrame, path: str, partition_by: str | None = None, rows_per_group: int = 0
) -> DataFrame:
    """Write `rows` as a new Parquet table and read it back. A nonzero `rows_per_group` caps the row group size."""
    write_options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    rows.write.options(**write_options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the query does not need a Python worker."""
    parsed_schema = StructType.fromDDL(schema)
    records = [dict(zip(parsed_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(parsed_schema)),
        parsed_schema,
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
