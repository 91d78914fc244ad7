"""Deduplicate a fact table within its write tasks, so that rows are shuffled once instead of twice.

Duplicates share a timestamp and user, so they fall in the same section: one day and a range of user buckets.
Spark cannot split skewed shuffle partitions that feed an aggregate, so section sizes are counted first. Their
cumulative row range is split evenly across writers, so a hot day or user gets more tasks instead of larger ones.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bannerlake.functions.measures import total
from bannerlake.operators.cleaning import resolve_repeats
from bannerlake.sinks.day_tables import EVENT_DAY
from bannerlake.sinks.snapshots import USER_BUCKET, USER_BUCKETS, with_layout_columns
from bannerlake.tables import Table
from bannerlake.workspace import checkpoint_with_metrics

# A fact row takes about 200 bytes in a sort, so each of a writer's two sorts holds about 30 MB.
ROWS_PER_WRITER = 150_000
SECTIONS_PER_DAY = 64
# Rows with a null timestamp share a sentinel day that sorts before every real date.
_NULL_DAY_SENTINEL = -(1 << 31)


class WriterAllocation:
    """Assign a fact table's typed `records`, duplicates included, to `count` write tasks. Planning takes one scan."""

    def __init__(self, records: DataFrame, table: Table):
        self._table = table
        day = F.coalesce(F.unix_date(EVENT_DAY), F.lit(_NULL_DAY_SENTINEL)).cast("long")
        bucket_range = F.floor(F.col(USER_BUCKET) * SECTIONS_PER_DAY / USER_BUCKETS)
        self._records = with_layout_columns(records, table).withColumn(
            "_section", day * SECTIONS_PER_DAY + bucket_range
        )

        # The number of sections is bounded by the date range, regardless of row count.
        sizes = self._records.groupBy(EVENT_DAY, "_section").agg(
            F.count("*").alias("_size")
        )
        start_offset = F.sum("_size").over(Window.orderBy("_section")) - F.col("_size")
        avg_size = F.sum("_size").over(Window.partitionBy(EVENT_DAY)) / SECTIONS_PER_DAY
        sections = sizes.withColumns(
            {
                "_start": start_offset,
                "_crowded": F.col("_size") > avg_size + ROWS_PER_WRITER,
            }
        )
        self._sections, metrics = checkpoint_with_metrics(
            sections, rows=total("_size"), crowded=F.count_if("_crowded")
        )
        self._any_crowded = metrics["crowded"] > 0
        self.count = math.ceil(metrics["rows"] / ROWS_PER_WRITER)

    def resolved_rows(self) -> DataFrame:
        """Return the deduplicated rows, partitioned by write task."""
        row_offset = F.col("_start") + F.pmod(
            F.xxhash64(*self._table.repeat_key), "_size"
        )
        writer_id = (row_offset / ROWS_PER_WRITER).cast("int").alias("_writer")
        joined_df = self._records.join(F.broadcast(self._sections), "_section", "left")
        columns = [*self._table.field_names, writer_id]
        # The dedup key determines the writer ID. Adding it to the key tells Spark that duplicates are co-located.
        table_with_writer_key = replace(
            self._table, repeat_key=(*self._table.repeat_key, "_writer")
        )
        if self._any_crowded:
            # Skew may come from duplicates of a single row, so deduplicate before they all reach one writer.
            deduped_skewed_df = resolve_repeats(
                joined_df.filter("_crowded").select(columns), table_with_writer_key
            )
            assigned_df = (
                joined_df.filter(~F.col("_crowded"))
                .select(columns)
                .unionByName(deduped_skewed_df)
            )
        else:
            assigned_df = joined_df.select(columns)
        return resolve_repeats(
            assigned_df.repartitionById(self.count, "_writer"), table_with_writer_key
        ).drop("_writer")
