"""Tests that user erasure searches each table once and handles malformed rows like any others."""

import pytest

from bannerlake.operators import joins
from bannerlake.plain_sql import plain_sql
from bannerlake.plans.erasure import erase_former_users
from bannerlake.sinks.day_tables import DayTable
from tests.comparing import assert_matches_sql
from tests.counters import with_row_counter
from tests.feeds import impression, write_feeds

# All users and their rows are synthetic test data.
DELETED_USER = ("U0", None, None, None, "2024-01-01")
CAMPAIGN = ("C1", "10", None, None)


def test_impressions_are_searched_once(spark_without_broadcasts, tmp_path, monkeypatch):
    rows_read = spark_without_broadcasts.sparkContext.accumulator(0)
    monkeypatch.setattr(DayTable, "read", with_row_counter(DayTable.read, rows_read))
    impressions = [impression(f"U{i}", "2024-04-02") for i in range(1000)]
    input_dir = write_feeds(
        tmp_path,
        raw_impressions=impressions,
        raw_users=[DELETED_USER],
        raw_campaigns=[CAMPAIGN],
    )
    assert_matches_sql(
        erase_former_users(spark_without_broadcasts, input_dir),
        input_dir,
        plain_sql("erase_former_users"),
    )
    # Five scans: one to search, two to rewrite, and two to compute campaign totals before and after.
    assert round(rows_read.value / len(impressions)) == 5


@pytest.mark.parametrize(
    "former",
    [[DELETED_USER, DELETED_USER], []],
    ids=["one former user", "no former user"],
)
def test_handles_malformed_rows_and_prefilter_false_positives(
    spark_without_broadcasts, tmp_path, monkeypatch, former
):
    monkeypatch.setattr(joins, "MOST_BITMAP_WORDS", 1)
    other_user_rows = [
        impression(f"U{i}", f"2024-04-0{day}", flag=1)
        for i in range(1, 400)
        for day in (1, 2)
    ]
    deleted_user_rows = [
        impression("U0", ts, flag=1)
        for ts in ("2024-04-02", "2024-04-02", "2024-04-03", "unreadable")
    ]
    unknown_campaign_rows = [
        impression("U1", "2024-04-04", campaign=None, flag=2),
        impression("", "n/a", campaign="C9", flag="?"),
    ]
    input_dir = write_feeds(
        tmp_path,
        raw_impressions=[
            *other_user_rows,
            *deleted_user_rows,
            *unknown_campaign_rows,
            impression(None, "2024-04-02"),
        ],
        raw_installs=[
            ("U0", None, None),
            ("U0", None, None),
            ("U1", None, None),
            (None, None, None),
        ],
        raw_users=[
            *former,
            (None, None, None, None, "2024-01-01"),
            ("U1", None, None, None, None),
        ],
        raw_campaigns=[CAMPAIGN],
    )
    assert_matches_sql(
        erase_former_users(spark_without_broadcasts, input_dir),
        input_dir,
        plain_sql("erase_former_users"),
    )
