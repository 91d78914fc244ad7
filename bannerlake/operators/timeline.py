"""Skew-resistant time series operations that never process a key's entire history in one task.

A window partitioned by user alone sends a catch-all user's rows, perhaps a third of the table, to
a single task. Here windows are partitioned by key and hour. Only a few rows per hour enter the
key-wide window, so its size is bounded by the time range. The results are exact.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from bannerlake.functions.times import epoch, time_bucket
from bannerlake.operators.dedup import Preference
from bannerlake.operators.joins import union_all
from bannerlake.workspace import checkpoint

TIME_BUCKET = timedelta(hours=1)

Aggregate = Callable[[Column | str], Column]
Order = Sequence[str | Column]


def with_running_aggregates(
    events: DataFrame,
    key: Sequence[str],
    order_by: Order,
    **aggregates: tuple[Aggregate, Column]
) -> DataFrame:
    """Add running aggregates over each key's events up to and including the current row.

    `order_by` must start with the name of a non-null timestamp column. Each aggregate is a pair of
    `F.sum`, `F.min` or `F.max` and the value to aggregate. The aggregate of all preceding time buckets
    is carried into each bucket as an extra row with a null timestamp, which sorts first.
    """
    values = {name: value for name, (_, value) in aggregates.items()}
    bucketed = checkpoint(
        events.withColumns(
            {"_slice": time_bucket(F.col(order_by[0]), TIME_BUCKET), **values}
        )
    )
    preceding_buckets = (
        Window.partitionBy(*key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        bucketed.groupBy(*key, "_slice")
        .agg(
            *(agg_func(name).alias(name) for name, (agg_func, _) in aggregates.items())
        )
        .withColumns(
            {
                name: agg_func(name).over(preceding_buckets)
                for name, (agg_func, _) in aggregates.items()
            }
        )
        .dropna(how="all", subset=list(aggregates))
    )
    running_window = (
        Window.partitionBy("_slice", *key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([bucketed, carryover])
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
        .filter(F.col(order_by[0]).isNotNull())
        .drop("_slice")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    probe_time: str,
    event_time: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Join each probe row to its key's latest event at or before it, looking back at most `tolerance`.

    Timestamp ties are broken by the other event columns, ascending with nulls last. Unmatched probes
    get null event columns. Probes and events are unioned, so no candidate pairs are materialized.
    """
    preference = Preference.among(events, key)
    latest_first = F.struct(
        (epoch() - F.col(event_time)).alias("age"), preference.pack().alias("row")
    )
    candidates = events.select(
        *key, F.col(event_time).alias(probe_time), latest_first.alias("_event")
    )
    timeline = union_all(
        [
            candidates.withColumn("_is_probe", F.lit(False)),
            probes.withColumn("_is_probe", F.lit(True)),
        ]
    )
    matched = with_running_aggregates(
        timeline, key, [probe_time, "_is_probe"], _event=(F.min, F.col("_event"))
    )
    event = F.col("_event.row")
    if tolerance is not None:
        event = F.when(event[event_time] >= F.col(probe_time) - F.lit(tolerance), event)
    event_columns = preference.unpack(event)
    return (
        matched.filter("_is_probe")
        .withColumns(event_columns)
        .select(*probes.columns, *event_columns)
    )


def with_lag(
    df: DataFrame,
    key: Sequence[str],
    order_by: Order,
    value_column: str,
    output_column: str,
    offset: int = 1,
) -> DataFrame:
    """Add `value_column` lagged by `offset` rows, like `F.lag` but skipping rows tied with the current row.

    `order_by` must start with the name of a non-null timestamp column. In a large time bucket, most
    rows resolve their lag within the bucket. Only its first and last `offset` rows enter the key-wide
    window partition; the rest pass through that stage in a separate partition per bucket.
    """
    bucket_window = Window.partitionBy("_slice", *key).orderBy(*order_by)
    boundary_window = Window.partitionBy(*key, "_lane").orderBy(*order_by)

    def get_first_peer_lag(window: WindowSpec) -> Column:
        return F.first("_lagged").over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )

    bucket_columns = {
        "_lagged": F.lag(value_column, offset).over(bucket_window),
        "_is_settled": F.rank().over(bucket_window) > offset,
        "_is_needed_later": F.lead(order_by[0], offset).over(bucket_window).isNull(),
    }
    subpartition = F.when(
        F.col("_is_settled") & ~F.col("_is_needed_later"), F.col("_slice")
    )
    return (
        df.withColumn("_slice", time_bucket(F.col(order_by[0]), TIME_BUCKET))
        .withColumns(bucket_columns)
        .withColumns(
            {output_column: get_first_peer_lag(bucket_window), "_lane": subpartition}
        )
        .withColumn("_lagged", F.lag(value_column, offset).over(boundary_window))
        .withColumn(
            output_column,
            F.when(F.col("_is_settled"), F.col(output_column)).otherwise(
                get_first_peer_lag(boundary_window)
            ),
        )
        .select(*df.columns, output_column)
    )


def with_rolling_count(
    df: DataFrame,
    key: Sequence[str],
    time_column: str,
    lookback: timedelta,
    output_column: str,
) -> DataFrame:
    """Add a per-key count of rows from `lookback` before each row up to its timestamp, both ends inclusive.

    Each row emits +1 at its timestamp and -1 on expiry, and is carried into the next time bucket if
    it expires there. This costs one sort, whereas a sliding frame would be quadratic during a burst.
    """
    bucket_width = max(TIME_BUCKET, lookback * 2)
    start_time = F.col(time_column)
    expiry_time = F.col(time_column) + F.lit(lookback + timedelta.resolution)
    start_bucket = time_bucket(start_time, bucket_width)
    expiry_bucket = time_bucket(expiry_time, bucket_width)

    def build_delta(
        bucket: Column, timestamp: Column, change: int, is_row: bool = False
    ) -> Column:
        fields = {
            "_slice": bucket,
            "_at": timestamp,
            "_change": F.lit(change),
            "_is_row": F.lit(is_row),
        }
        return F.struct(*(column.alias(name) for name, column in fields.items()))

    deltas = F.array(
        build_delta(start_bucket, start_time, 1, is_row=True),
        F.when(
            start_bucket != expiry_bucket, build_delta(expiry_bucket, start_time, 1)
        ),
        build_delta(expiry_bucket, expiry_time, -1),
    )
    return (
        df.select("*", F.inline(deltas))
        .filter(F.col("_change").isNotNull())
        .withColumn(
            output_column,
            F.sum("_change").over(Window.partitionBy("_slice", *key).orderBy("_at")),
        )
        .filter("_is_row")
        .select(*df.columns, output_column)
    )
