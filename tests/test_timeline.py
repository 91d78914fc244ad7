"""Tests that time-bucketed operators match a brute-force computation over the full timeline."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from bannerlake.functions.times import epoch
from bannerlake.operators.timeline import (
    as_of_join,
    with_lag,
    with_running_aggregates,
    with_rolling_count,
)
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, largest_partition_share

SCHEMA = "key string, time timestamp_ntz, id long"


def generate_random_events(seed: int, count: int) -> list[tuple]:
    """Generate events in dense and sparse hours before and after the Unix epoch, with many tied timestamps."""
    rng = Random(seed)
    minutes = [
        rng.choice([rng.randrange(-90, 90, 5), rng.randrange(-9000, 9000, 30)])
        for _ in range(count)
    ]
    times = [datetime(1970, 1, 1) + timedelta(minutes=offset) for offset in minutes]
    return [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), time, event_id)
        for event_id, time in enumerate(times)
    ]


EVENTS = generate_random_events(1, 500)


def get_sorted_events(key: str | None) -> list[tuple]:
    return sorted(
        (time, event_id) for event_key, time, event_id in EVENTS if event_key == key
    )


def test_running_sum(spark):
    result_df = with_running_aggregates(
        create_local_df(spark, EVENTS, SCHEMA),
        ["key"],
        ["time", "id"],
        so_far=(F.sum, F.col("id")),
    )
    expected = [
        (*row, sum(event[1] for event in get_sorted_events(row[0]) if event <= row[1:]))
        for row in EVENTS
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("offset", [1, 3])
def test_lag_ignores_ties(spark, offset):
    def get_expected_lag(key, time):
        earlier_times = [
            event_time for event_time, _ in get_sorted_events(key) if event_time < time
        ]
        return earlier_times[-offset] if len(earlier_times) >= offset else None

    result_df = with_lag(
        create_local_df(spark, EVENTS, SCHEMA),
        ["key"],
        ["time"],
        "time",
        "previous",
        offset,
    )
    assert_same_rows(result_df, [(*row, get_expected_lag(*row[:2])) for row in EVENTS])


@pytest.mark.parametrize(
    "span", [timedelta(0), timedelta(minutes=10), timedelta(hours=5)]
)
def test_rolling_count_window_bounds_are_inclusive(spark, span):
    result_df = with_rolling_count(
        create_local_df(spark, EVENTS, SCHEMA), ["key"], "time", span, "recent"
    )
    expected = [
        (
            *row,
            sum(
                row[1] - span <= time <= row[1] for time, _ in get_sorted_events(row[0])
            ),
        )
        for row in EVENTS
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("within", [None, timedelta(minutes=30)])
def test_as_of_join_matches_latest_event_and_breaks_ties_by_lowest_id(spark, within):
    def get_expected_match(key, as_of):
        candidates = [
            event
            for event in get_sorted_events(key)
            if event[0] <= as_of and (not within or as_of - event[0] <= within)
        ]
        return min(
            candidates,
            key=lambda event: (as_of - event[0], event[1]),
            default=(None, None),
        )

    probes = [row[:2] for row in generate_random_events(2, 200)]
    probe_df = create_local_df(spark, probes, "key string, at timestamp_ntz")
    result_df = as_of_join(
        probe_df, create_local_df(spark, EVENTS, SCHEMA), ["key"], "at", "time", within
    )
    assert_same_rows(
        result_df, [(*probe, *get_expected_match(*probe)) for probe in probes]
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: with_running_aggregates(
            df, ["key"], ["time"], answer=(F.sum, F.col("id"))
        ),
        lambda df: with_lag(df, ["key"], ["time"], "id", "answer", offset=3),
        lambda df: with_rolling_count(
            df, ["key"], "time", timedelta(minutes=1), "answer"
        ),
    ],
    ids=["running", "previous", "trailing count"],
)
def test_hot_key_is_distributed_across_partitions(spark_with_all_tasks, operation):
    time = F.timestamp_add("SECOND", F.col("id") * 10, epoch())
    skewed_df = spark_with_all_tasks.range(60_000).withColumns(
        {"key": F.lit("hot"), "time": time}
    )
    assert largest_partition_share(operation(skewed_df).filter("answer > 0")) < 1 / 4
