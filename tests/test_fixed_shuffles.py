"""Tests that the shuffle partition count scales with input size even when AQE coalescing is disabled."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from bannerlake import sizing
from bannerlake.plans import staging
from bannerlake.plans.loaded import Loaded
from bannerlake.tables import IMPRESSIONS
from tests.comparing import assert_matches_sql, largest_partition_share
from tests.feeds import impression, write_feeds

START_TIME = datetime(2024, 4, 8)
AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"
COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@pytest.fixture
def session(spark, monkeypatch) -> SparkSession:
    """Return a session in which a few thousand rows need more than its two shuffle partitions."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 8192)
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_SHUFFLE_TASK", 4096)
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "2")
    return session


def write_test_feeds(directory: Path, num_rows: int) -> str:
    impressions = [
        impression(f"U{i}", START_TIME + timedelta(minutes=i), campaign="C1000")
        for i in range(num_rows)
    ]
    return write_feeds(
        directory,
        raw_impressions=impressions,
        raw_impressions_late=[impression("U0", START_TIME, flag=1)],
        raw_users=[("U0", None, None, None, "2024-05-15")],
    )


@pytest.mark.parametrize("switched_off", [AQE_ENABLED_KEY, COALESCE_PARTITIONS_KEY])
def test_shuffle_partition_size_stays_bounded_as_input_grows(
    session, tmp_path, switched_off
):
    session.conf.set(switched_off, "false")
    for num_rows in (2000, 8000):
        impressions_df = Loaded(
            session, write_test_feeds(tmp_path / str(num_rows), num_rows)
        ).rows(IMPRESSIONS)
        assert round(largest_partition_share(impressions_df) * num_rows) <= 500


def test_shuffle_partitions_config_is_unchanged_when_coalescing_is_enabled(
    session, tmp_path
):
    Loaded(session, write_test_feeds(tmp_path, 2000)).rows(IMPRESSIONS)
    assert (
        sizing.get_shuffle_partitions(session)
        > int(session.conf.get(SHUFFLE_PARTITIONS_KEY))
        == 2
    )
