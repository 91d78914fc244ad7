"""Locate and read feeds in an input folder, as either Parquet or the original CSV export."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from bannerlake.files import HadoopFileSystem, literally
from bannerlake.sizing import repartition_if_oversized, size_tasks_for
from bannerlake.sources.csv_files import DEFAULT_CSV_HINTS, CsvHints, read_csv_feed
from bannerlake.sources.headers import align_columns
from bannerlake.tables import FEEDS, Table
from bannerlake.workspace import run_concurrently


def parquet_path(folder: str, name: str) -> str:
    """Return the path of a Parquet table in an input folder. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def feed_path(spark: SparkSession, folder: str, feed: str) -> str:
    """Resolve the path of `feed`, preferring `<feed>.parquet` and falling back to CSV.

    The six regular feeds use their standard export file name for CSV; follow-up deliveries use `<feed>.csv`.
    """
    table = FEEDS[feed]
    parquet_candidate = parquet_path(folder, feed)
    csv_candidate = (
        f"{folder}/{table.file_name}" if feed == table.feed else f"{folder}/{feed}.csv"
    )
    if path := next(
        filter(HadoopFileSystem(spark).exists, (parquet_candidate, csv_candidate)), None
    ):
        return path
    raise FileNotFoundError(f"Found neither {parquet_candidate} nor {csv_candidate}")


def read_parquet_files(
    spark: SparkSession, paths: list[str], table: Table
) -> DataFrame:
    """Read a feed as strings from Parquet files or directories, some of which may lack optional columns."""
    is_single_file = len(paths) == 1 and not HadoopFileSystem(spark).is_folder(paths[0])
    raw_df = spark.read.parquet(*map(literally, paths), mergeSchema=not is_single_file)
    size_tasks_for(spark, *paths)
    return align_columns(raw_df, table)


def read_feed(
    spark: SparkSession, folder: str, feed: str, csv_hints: CsvHints = DEFAULT_CSV_HINTS
) -> DataFrame:
    """Read `feed` as raw strings with its table's column names."""
    path = feed_path(spark, folder, feed)
    if path == parquet_path(folder, feed):
        return repartition_if_oversized(
            read_parquet_files(spark, [path], FEEDS[feed]), path
        )
    return read_csv_feed(spark, path, FEEDS[feed], csv_hints)


def read_feeds(
    spark: SparkSession, folder: str, feeds: Iterable[str]
) -> dict[str, DataFrame]:
    """Read feeds concurrently into a dict keyed by name. Missing follow-up feeds are skipped."""

    def read_named_feed(feed: str) -> tuple[str, DataFrame | None]:
        try:
            return feed, read_feed(spark, folder, feed)
        except FileNotFoundError:
            if feed == FEEDS[feed].feed:
                raise
            return feed, None

    return {
        feed: raw_df
        for feed, raw_df in run_concurrently(spark, read_named_feed, feeds)
        if raw_df is not None
    }
