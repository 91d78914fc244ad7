"""Parquet layout of table snapshots. For fact tables, the layout serves the same purpose as database indexes.

Time filters use day partitions. User lookups use `user_bucket`, a hash of the user ID: each file in a day
covers a range of buckets and is sorted by campaign and then by bucket, which also speeds up campaign lookups.
Bloom filters on the bucket and the user ID let scans skip additional row groups.
Rows with a null timestamp accumulate indefinitely in the null partition, so it is subpartitioned by bucket range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bannerlake.files import literally
from bannerlake.sinks.day_tables import EVENT_DAY, DayTable, Layout, with_event_day
from bannerlake.tables import Table

USER_BUCKET = "user_bucket"
DAY_PART = "day_part"
USER_BUCKETS = 16_384
UNTIMED_PARTS = 16
# The shuffle partition count is tuned to the data volume, so it also determines the number of splits per day.
_SHUFFLE_PARTITIONS_PER_SPLIT = 256


def user_bucket() -> Column:
    """Return the hash bucket of `user_id`."""
    return (
        F.pmod(F.xxhash64("user_id"), F.lit(USER_BUCKETS))
        .cast("int")
        .alias(USER_BUCKET)
    )


def _bucket_range_id(num_ranges: int) -> Column:
    return (F.col(USER_BUCKET) * (num_ranges / USER_BUCKETS)).cast("int")


class _FactLayout(Layout):
    @property
    def place_columns(self) -> tuple[str, ...]:
        return USER_BUCKET, *self.partition_by

    def spread(self, df: DataFrame) -> DataFrame:
        num_splits = (
            1
            + int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            // _SHUFFLE_PARTITIONS_PER_SPLIT
        )
        split_df = df.withColumn("_slice", _bucket_range_id(num_splits))
        return split_df.hint("rebalance", *self.partition_by, "_slice").drop("_slice")


def get_table_layout(table: Table) -> Layout:
    """Return the table's file layout. Dimension tables are unpartitioned and unsorted."""
    if not table.time_column:
        return Layout(partition_by=())
    sort_columns = [
        USER_BUCKET if name == "user_id" else name for name in table.lookup_columns
    ]
    return _FactLayout(
        (EVENT_DAY, DAY_PART),
        (*sort_columns, "user_id"),
        searched=(USER_BUCKET, "user_id"),
    )


def with_layout_columns(df: DataFrame, table: Table) -> DataFrame:
    """Add the bucket and partition columns to typed fact rows."""
    if not table.time_column:
        return df
    day_part = F.when(
        F.col(EVENT_DAY).isNull(), _bucket_range_id(UNTIMED_PARTS)
    ).otherwise(0)
    return with_event_day(df.select("*", user_bucket()), table.time_column).withColumn(
        DAY_PART, day_part
    )


def schema_with_layout_columns(table: Table) -> StructType:
    """Return the stored schema, plus the bucket and partition columns for fact tables."""
    if not table.time_column:
        return table.stored_schema
    return (
        table.stored_schema.add(USER_BUCKET, "integer")
        .add(EVENT_DAY, "date")
        .add(DAY_PART, "integer")
    )


def open_snapshot(spark: SparkSession, table: Table, path: str) -> DayTable:
    """Open a snapshot as a table that supports partition-level reads and updates."""
    return DayTable(
        spark, path, schema_with_layout_columns(table), get_table_layout(table)
    )


def read_snapshot(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Read a snapshot without its layout columns."""
    return (
        spark.read.schema(schema_with_layout_columns(table))
        .parquet(literally(path))
        .select(*table.stored_schema.names)
    )
