"""Sessionisation: merge activity spans, each with a `first_time` and a `last_time`, into sessions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bannerlake.functions.measures import totals
from bannerlake.functions.times import time_bucket


def span_aggregates(*count_cols: str) -> list[Column]:
    """Return the aggregates that merge spans: the earliest start, the latest end and the sums of `count_cols`."""
    return [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *totals(*count_cols),
    ]


def pre_aggregate_spans(
    spans: DataFrame, key: Sequence[str], gap: timedelta, *count_cols: str
) -> DataFrame:
    """Merge a key's spans that start in the same `gap`-sized time bucket, since they must share a session.

    This is a plain aggregation that reduces even a hot key to one row per time bucket.
    """
    bucket = time_bucket(F.col("first_time"), gap).alias("_period")
    return (
        spans.groupBy(*key, bucket).agg(*span_aggregates(*count_cols)).drop("_period")
    )


def with_session_number(
    spans: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Number each key's sessions from 1. A span starts a session if it begins more than `gap` after all prior spans end."""
    window = Window.partitionBy(*key).orderBy("first_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_starts",
            F.coalesce(F.col("first_time") > previous_end + F.lit(gap), F.lit(True)),
        )
        .withColumn("session_no", F.count_if("_starts").over(window).cast("int"))
        .drop("_starts")
    )


def session_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    gap: timedelta,
    *count_cols: str
) -> DataFrame:
    """Compute the changes that `incoming` spans make to the `existing` sessions.

    A new or updated session has `sign` 1, and each existing session merged into it is retracted with `sign` -1.
    """
    is_new, sign = F.col("_is_new"), F.col("sign")
    new_spans = pre_aggregate_spans(incoming, key, gap, *count_cols).withColumn(
        "_is_new", F.lit(True)
    )
    spans = existing.withColumn("_is_new", F.lit(False)).unionByName(new_spans)
    return (
        with_session_number(spans, key, gap)
        .withColumn(
            "_has_changed",
            F.bool_or(is_new).over(Window.partitionBy(*key, "session_no")),
        )
        .filter("_has_changed")
        .withColumn(
            "sign", F.explode(F.when(is_new, F.lit([1])).otherwise(F.lit([1, -1])))
        )
        .groupBy(
            *key,
            "session_no",
            "sign",
            F.when(sign < 0, F.col("first_time")).alias("_withdrawn")
        )
        .agg(*span_aggregates(*count_cols))
        .select(*existing.columns, "sign")
    )
