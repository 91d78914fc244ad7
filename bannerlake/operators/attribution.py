"""Attribute installs to the impressions that preceded them.

Installs are never joined pairwise to a user's impressions, because that is quadratic for a hot user id.
Instead, both are unioned into one timeline and attribution is computed from running aggregates.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.functions.times import seconds_between
from bannerlake.operators.joins import LookupTable, union_all
from bannerlake.operators.timeline import (
    Order,
    as_of_join,
    with_lag,
    with_running_aggregates,
)
from bannerlake.workspace import checkpoint

# Timeline row kinds. Their order breaks timestamp ties so that both bounds of a lookback period are inclusive.
_OPENS, _TOUCH, _CLOSES = 0, 1, 2


def with_last_click(
    installs: DataFrame, clicks: DataFrame, period: timedelta | None
) -> DataFrame:
    """Join each install to its user's last click within `period` and add `delay_seconds`. Ties go to the lowest banner id."""
    candidates = clicks.drop("is_clicked").withColumnRenamed(
        "event_timestamp", "click_timestamp"
    )
    attributed = as_of_join(
        installs,
        candidates,
        ["user_id"],
        "install_timestamp",
        "click_timestamp",
        period,
    )
    return attributed.withColumn(
        "delay_seconds",
        seconds_between(F.col("click_timestamp"), F.col("install_timestamp")),
    )


def near_installs(
    impressions: DataFrame, installs: DataFrame, period: timedelta
) -> DataFrame:
    """Keep impressions within the overall time range of their user's lookback periods. This usually drops most rows."""
    install_ts = F.col("install_timestamp")
    bounds = installs.groupBy("user_id").agg(
        (F.min(install_ts) - F.lit(period)).alias("since"),
        F.max(install_ts).alias("until"),
    )
    return (
        LookupTable(bounds, "user_id")
        .attach(impressions)
        .filter(F.col("event_timestamp").between(F.col("since"), F.col("until")))
        .select(*impressions.columns)
    )


def _is_kind(kind: int) -> Column:
    return F.col("kind") == kind


def _timeline_order() -> Order:
    return ["time", "kind", F.asc_nulls_last("banner_id")]


def _build_period_boundaries(installs: DataFrame, period: timedelta) -> DataFrame:
    """Build two timeline rows per install, marking the start and end of its lookback period."""
    period_end = F.col("install_timestamp")
    return (
        installs.withColumn("kind", F.explode(F.lit([_OPENS, _CLOSES])))
        .withColumn(
            "time",
            F.when(_is_kind(_OPENS), period_end - F.lit(period)).otherwise(period_end),
        )
        .drop("install_timestamp")
    )


def _build_numbered_timeline(
    touches: DataFrame, installs: DataFrame, period: timedelta
) -> DataFrame:
    """Union touches and period boundaries, adding the per-user running counts `opened`, `closed` and `touch_no`."""
    touch_rows = touches.select(
        "user_id", F.col("event_timestamp").alias("time"), "banner_id", "campaign_id"
    )
    timeline = union_all(
        [
            touch_rows.withColumn("kind", F.lit(_TOUCH)),
            _build_period_boundaries(installs, period),
        ]
    )
    kinds = {"opened": _OPENS, "touch_no": _TOUCH, "closed": _CLOSES}
    counters = {
        name: (F.sum, _is_kind(kind).cast("long")) for name, kind in kinds.items()
    }
    return with_running_aggregates(timeline, ["user_id"], _timeline_order(), **counters)


def _get_touch_ranges(timeline: DataFrame) -> DataFrame:
    """Return the `first` and `last` touch number for each install that has touches."""
    install_no = F.when(_is_kind(_OPENS), F.col("opened")).otherwise(F.col("closed"))
    return (
        timeline.filter(~_is_kind(_TOUCH))
        .groupBy("user_id", install_no.alias("install_no"))
        .agg(
            F.max("time").alias("install_timestamp"),
            (F.min("touch_no") + 1).alias("first"),
            F.max("touch_no").alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
    )


def credit_touches(
    touches: DataFrame, installs: DataFrame, period: timedelta
) -> DataFrame:
    """Compute each touch's attribution credit, summed over all installs whose lookback period contains it.

    The four attribution models are `first_touch`, `last_touch`, `linear_credit`, and `touched_installs`,
    which counts an install once per campaign, at the campaign's first touch in the period.

    All periods have the same length, so they open and close in the same order. A touch therefore falls
    in the periods numbered `closed` + 1 to `opened`, and a period covers a contiguous range of touch numbers.
    """
    timeline = checkpoint(_build_numbered_timeline(touches, installs, period))
    touch_ranges = _get_touch_ranges(timeline)
    order = _timeline_order()
    first_last_counts = (
        touch_ranges.unpivot("user_id", ["first", "last"], "end", "touch_no")
        .groupBy("user_id", "touch_no")
        .agg(
            *(
                F.count_if(F.col("end") == end).alias(f"{end}_touch")
                for end in ("first", "last")
            )
        )
    )
    # Use a decimal so the share cancels exactly when its period closes; a double would leave rounding error.
    share = (1 / (F.col("last") - F.col("first") + 1)).cast("decimal(20,18)")
    signed_share = F.when(_is_kind(_OPENS), share).otherwise(-share).alias("share")
    deltas = _build_period_boundaries(touch_ranges, period).select(
        "user_id", "time", "kind", signed_share
    )
    in_period = timeline.filter(_is_kind(_TOUCH) & (F.col("opened") > F.col("closed")))
    credited = with_running_aggregates(
        union_all([in_period, deltas]),
        ["user_id"],
        order,
        linear_credit=(F.sum, F.col("share")),
    )
    return (
        with_lag(
            credited.filter(_is_kind(_TOUCH)),
            ["user_id", "campaign_id"],
            order,
            "opened",
            "opened_before",
        )
        .withColumn(
            "touched_installs", F.col("opened") - F.greatest("closed", "opened_before")
        )
        .join(first_last_counts, ["user_id", "touch_no"], "left")
        .select(
            "campaign_id",
            "touched_installs",
            "first_touch",
            "last_touch",
            "linear_credit",
        )
    )
