"""Tests that an oversized Parquet row group is split across tasks without changing its rows."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bannerlake import sizing
from bannerlake.files import get_input_paths
from bannerlake.jobs import JOBS
from bannerlake.operators import cleaning
from bannerlake.operators.dedup import keep_best
from bannerlake.plain_sql import plain_sql
from bannerlake.plans import staging
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import IMPRESSIONS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.feeds import impression, write_feeds
from tests.runs import Result

START_TIME = datetime(2024, 4, 8)
IMPRESSION_ROWS = [
    *(
        impression(
            f"U{i % 700}", START_TIME + timedelta(minutes=5 * i), campaign="C1000"
        )
        for i in range(3000)
    ),
    *[impression("U0", START_TIME, campaign="C1000")] * 1500,
    impression(None, START_TIME),
]
ROWS_PER_TASK = 1000


@pytest.fixture
def session(spark, monkeypatch) -> SparkSession:
    """Return a session in which a few thousand rows exceed the per-task limit."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 8192)
    monkeypatch.setattr(sizing, "MOST_SCAN_TASK_ROWS", ROWS_PER_TASK)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionNum", "8")
    return session


def write_parquet_feeds(
    directory: Path, row_group_size: int = len(IMPRESSION_ROWS), **headers: str
) -> str:
    write_feeds(
        directory,
        raw_impressions=IMPRESSION_ROWS,
        raw_impressions_late=[impression("U0", START_TIME, flag=1)],
        raw_users=[("U0", None, None, None, "2024-05-15")],
    )
    path = directory / "raw_impressions.parquet"
    renamed_table = pyarrow.parquet.read_table(path).rename_columns(headers)
    pyarrow.parquet.write_table(renamed_table, path, row_group_size=row_group_size)
    return str(directory)


def get_max_partition_rows(df: DataFrame) -> int:
    return (
        df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()[0]
    )


@pytest.mark.parametrize("headers", [{}, {"event_timestamp": "timestamp"}])
def test_splitting_large_row_group_preserves_duplicates(session, tmp_path, headers):
    feed_df = read_feed(
        session, write_parquet_feeds(tmp_path, **headers), IMPRESSIONS.feed
    )
    assert get_max_partition_rows(feed_df) <= ROWS_PER_TASK
    assert (
        feed_df.schema == IMPRESSIONS.raw_schema and len(get_input_paths(feed_df)) == 1
    )
    assert_same_rows(feed_df, IMPRESSION_ROWS)


@pytest.mark.parametrize(
    ("row_group_size", "allowed"), [(50, "true"), (len(IMPRESSION_ROWS), "false")]
)
def test_no_shuffle_when_row_groups_are_small_or_auto_sizing_is_disabled(
    session, tmp_path, row_group_size, allowed
):
    session.conf.set(sizing.AUTO_SIZE_TASKS_KEY, allowed)
    assert (
        "Exchange"
        not in Result.of(
            read_feed(
                session, write_parquet_feeds(tmp_path, row_group_size), IMPRESSIONS.feed
            )
        ).plan
    )


@pytest.mark.parametrize(
    "job",
    [
        "audience_targeting_match",
        "backfill_daily_totals",
        "layout_fact_tables",
        "lookup_campaign_period",
        "lookup_user_timelines",
        "merge_late_impressions",
        "refresh_merge_report",
    ],
)
def test_job_deduplicates_large_row_group_in_small_partitions(
    session, tmp_path, monkeypatch, job
):
    max_partition_sizes = []

    def deduplicate_spy(df: DataFrame, *args, **kwargs) -> DataFrame:
        max_partition_sizes.append(get_max_partition_rows(df))
        return keep_best(df, *args, **kwargs)

    for module in (cleaning, staging):
        monkeypatch.setattr(module, "keep_best", deduplicate_spy)
    input_dir = write_parquet_feeds(tmp_path)
    assert_matches_sql(JOBS[job](session, input_dir), input_dir, plain_sql(job))
    assert 0 < max(max_partition_sizes) <= ROWS_PER_TASK
