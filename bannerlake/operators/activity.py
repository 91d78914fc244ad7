"""Combine impressions, installs and app sessions into one event log, so they can be aggregated in a single shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.functions.measures import is_click
from bannerlake.operators.joins import union_all

ACTIVITY_COUNTS = ("impressions", "clicked", "installs", "sessions")


def build_activity_events(
    impressions: DataFrame | None = None,
    installs: DataFrame | None = None,
    actions: DataFrame | None = None,
) -> DataFrame:
    """Union the given fact tables, adding `time` and a 1 in each activity count that a row contributes to."""
    one = F.lit(1)
    facts = (
        (
            impressions,
            {
                "time": F.col("event_timestamp"),
                "impressions": one,
                "clicked": is_click().cast("int"),
            },
        ),
        (installs, {"time": F.col("install_timestamp"), "installs": one}),
        (actions, {"time": F.col("session_start"), "sessions": one}),
    )
    return union_all(
        df.withColumns(event_cols) for df, event_cols in facts if df is not None
    )
