"""Tests that an initial load deduplicates and partitions by day in a single shuffle, with balanced tasks."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.jobs import JOBS
from bannerlake.operators.cleaning import resolve_repeats
from bannerlake.plain_sql import plain_sql
from bannerlake.plans import writers
from bannerlake.plans.loaded import Loaded
from bannerlake.sinks import snapshots
from bannerlake.tables import IMPRESSIONS, Table
from tests.comparing import assert_matches_sql, assert_same_rows, get_query_plan
from tests.feeds import impression, write_feeds

ROWS_PER_WRITER = 100
NUM_ROWS = 2000
NOON = datetime(2024, 4, 2, 12)

# All impressions are synthetic test data.
FEEDS = {
    "many days": [
        impression(f"U{i}", NOON + timedelta(days=i % 8)) for i in range(NUM_ROWS)
    ],
    "one day": [impression(f"U{i}", NOON) for i in range(NUM_ROWS)],
    "no time": [impression(f"U{i}", "unreadable") for i in range(NUM_ROWS)],
    "one user": [
        impression("U1", NOON + timedelta(seconds=i)) for i in range(NUM_ROWS)
    ],
    "copies": [
        impression(f"U{i}" if i % 2 else "U0", NOON, flag=i % 3)
        for i in range(NUM_ROWS)
    ],
}


@pytest.fixture(autouse=True)
def small_shares(monkeypatch) -> None:
    monkeypatch.setattr(writers, "ROWS_PER_WRITER", ROWS_PER_WRITER)


def test_initial_load_uses_single_shuffle(spark, tmp_path, monkeypatch):
    plans = []
    original_writer = snapshots._FactLayout.writer

    def spy_writer(layout: snapshots.Layout, df: DataFrame):
        plans.append(get_query_plan(df).partition("Initial Plan")[0])
        return original_writer(layout, df)

    monkeypatch.setattr(snapshots._FactLayout, "writer", spy_writer)
    folder = write_feeds(
        tmp_path,
        raw_impressions=FEEDS["many days"],
        raw_campaigns_next=[("C1", "10", None, None)],
    )
    assert_matches_sql(
        JOBS["update_campaign_metrics"](spark, folder),
        folder,
        plain_sql("update_campaign_metrics"),
    )
    assert plans[0].count(" Exchange ") == 1


@pytest.mark.parametrize("feed", FEEDS)
def test_writer_partitions_are_not_skewed(spark, tmp_path, monkeypatch, feed):
    captured_dfs = []

    def spy_resolve_repeats(df: DataFrame, table: Table) -> DataFrame:
        captured_dfs.append(df)
        return resolve_repeats(df, table)

    monkeypatch.setattr(writers, "resolve_repeats", spy_resolve_repeats)
    loaded = Loaded(spark, write_feeds(tmp_path, raw_impressions=FEEDS[feed]))
    deduplicated_df = writers.WriterAllocation(
        loaded.records(IMPRESSIONS), IMPRESSIONS
    ).resolved_rows()
    assert_same_rows(deduplicated_df, loaded.rows(IMPRESSIONS))
    assert (
        captured_dfs[-1]
        .groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 1.5 * ROWS_PER_WRITER
    )


def test_days_are_split_only_at_writer_boundaries(spark, tmp_path):
    records_df = Loaded(
        spark, write_feeds(tmp_path, raw_impressions=FEEDS["many days"])
    ).records(IMPRESSIONS)
    result_df = snapshots.with_layout_columns(
        writers.WriterAllocation(records_df, IMPRESSIONS).resolved_rows(), IMPRESSIONS
    )
    assert (
        result_df.select(F.spark_partition_id(), "event_day").distinct().count()
        < NUM_ROWS // ROWS_PER_WRITER + 8
    )


def test_edge_case_deduplication_matches_reference_sql(
    spark_without_broadcasts, tmp_path
):
    times = (
        "2024-04-02 23:30:00",
        "2024-04-03T02:30:00+03:00",
        "1969-12-31 23:59:59",
        "unreadable",
    )
    edge_cases = [
        impression(user, time, banner, campaign, flag)
        for user in ("U1", "", None)
        for time in times
        for banner in ("B1", None)
        for campaign, flag in (("C2", 1), (None, 1), ("C1", 0), ("C1", "?"))
    ]
    hot_key_rows = [impression("U1", "unreadable", None, "C3", 2)] * 2 * ROWS_PER_WRITER
    folder = write_feeds(
        tmp_path,
        raw_impressions=[*edge_cases, *edge_cases, *hot_key_rows],
        raw_impressions_late=edge_cases,
    )
    merged_df = JOBS["merge_late_impressions"](spark_without_broadcasts, folder)
    assert_matches_sql(merged_df, folder, plain_sql("merge_late_impressions"))
