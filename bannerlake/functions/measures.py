"""Metric definitions shared by all reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def is_click() -> Column:
    """Return whether an impression was clicked (`is_clicked` > 0). A null flag counts as not clicked."""
    return F.coalesce(F.col("is_clicked") > 0, F.lit(False))


def event_day(timestamp_column: str = "event_timestamp") -> Column:
    """Return the UTC date of a timestamp column."""
    return F.col(timestamp_column).cast("date").alias("event_day")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def totals(*column_names: str) -> list[Column]:
    """Return the `total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def impressions() -> Column:
    """Count the impression rows in a group."""
    return F.count("*").alias("impressions")


def clicked() -> Column:
    """Count the clicked impressions in a group."""
    return F.count_if(is_click()).alias("clicked")


def clicks() -> Column:
    """Sum the click flags in a group, so a flag of 2 adds two clicks and -1 subtracts one."""
    return total("is_clicked").alias("clicks")


def reach() -> Column:
    """Return the exact distinct user count of a group."""
    return F.count_distinct("user_id").alias("reach")


def click_through_rate() -> Column:
    """Return `clicked` divided by `impressions`, or null if there are no impressions."""
    return F.try_divide("clicked", "impressions").alias("click_rate")


def share_of_group_total(value_column: str, *group_columns: str) -> Column:
    """Return an aggregated row's value as a fraction of its group's total."""
    return F.col(value_column) / F.sum(value_column).over(
        Window.partitionBy(*group_columns)
    )
