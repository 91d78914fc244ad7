"""Compare Spark results with DuckDB results or plain Python values, ignoring row order."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake.plain_sql import render_sql
from bannerlake.workspace import create_local_df
from tests.runs import Result

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_rows(df: DataFrame) -> list[tuple]:
    return Result.of(df).rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return plan.getvalue()


def rows_scanned(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its Parquet scans, excluding pruned files and row groups."""

    def count_scan_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    fresh_df = df.select("*")
    fresh_df.collect()
    return count_scan_rows(fresh_df._jdf.queryExecution().executedPlan())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    counts = [
        count
        for _, count in collect_rows(
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    ]
    return max(counts) / sum(counts)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Apply a column function to each string and return a mapping from input to output."""
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(F.col("text")))))


def _connect(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def sql_rows(input_dir: str, sql: str) -> list[tuple]:
    """The rows of a statement that may use the common tables, such as `loaded_impressions`."""
    with _connect(input_dir) as connection:
        return connection.sql(render_sql(sql)).fetchall()


def _sort_key(row: tuple) -> tuple[list[str], list[float]]:
    """Build a sort key with floats last, so that rounding errors do not reorder rows."""
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | Result, input_dir: str, sql: str) -> None:
    """Assert that `result` has the same columns, types and rows as a self-contained DuckDB query."""
    result = Result.of(result) if isinstance(result, DataFrame) else result
    with _connect(input_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            _SPARK_TYPES.get(str(sql_type).lower(), str(sql_type).lower())
            for sql_type in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result.rows, expected.fetchall())
