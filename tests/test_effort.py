"""Tests that jobs shuffle only the required rows and columns and avoid expensive recomputation."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from bannerlake import sizing
from bannerlake.jobs import JOBS
from bannerlake.models.incremental_lift import _count_exposed_days
from bannerlake.operators import joins
from bannerlake.plain_sql import plain_sql
from bannerlake.plans.loaded import Loaded
from bannerlake.sinks import day_tables, snapshots
from bannerlake.streaming import impressions
from bannerlake.tables import IMPRESSIONS
from bannerlake.workspace import create_local_df
from tests import comparing
from tests.feeds import impression, write_feeds

NUM_USERS = 100


@pytest.fixture
def folder(tmp_path) -> str:
    """Write feeds with one impression per user, one churned user and one late-arriving correction."""
    return write_feeds(
        tmp_path / "feeds",
        raw_impressions=[
            impression(f"U{i}", "2024-04-02", flag=i % 2) for i in range(NUM_USERS)
        ],
        raw_impressions_late=[impression("U2", "2024-04-02", flag=1)],
        raw_users=[
            (f"U{i}", "young", None, None, None if i else "2024-01-01")
            for i in range(NUM_USERS)
        ],
        raw_banners=[("B1", "видео", "Hello", "300x250", "young")],
        raw_campaigns=[("C1", "10", None, None)],
        raw_campaigns_next=[("C1", "10", None, None)],
    )


def test_cube_expansion_uses_fixed_partition_count(spark, folder):
    assert "REPARTITION_BY_NUM" in comparing.get_query_plan(
        JOBS["delivery_cube"](spark, folder)
    )


def test_micro_batch_updates_state_only_once(spark, folder):
    job = impressions.ImpressionSessions(spark)
    query = job.start(*job.feeds(folder, IMPRESSIONS), availableNow=True)
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == NUM_USERS + NUM_USERS // 2
    )


@pytest.fixture
def joined(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames that are shuffled for a salted join with a lookup table."""
    captured_dfs = []
    original_join = joins.salted_join

    def spy_salted_join(df: DataFrame, *args, **kwargs) -> DataFrame:
        captured_dfs.append(df.localCheckpoint())
        return original_join(df, *args, **kwargs)

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    return captured_dfs


@pytest.fixture
def dealt(monkeypatch) -> list[int]:
    """Capture the number of fact rows shuffled for each write, with the small-file threshold set to zero."""
    row_counts = []
    original_spread = snapshots._FactLayout.spread

    def spy_spread(layout: day_tables.Layout, df: DataFrame) -> DataFrame:
        row_counts.append(df.count())
        return original_spread(layout, df)

    monkeypatch.setattr(snapshots._FactLayout, "spread", spy_spread)
    monkeypatch.setattr(day_tables, "SMALL_FILE_BYTES", 0)
    return row_counts


def test_erasure_shuffles_only_rows_of_erased_users(
    spark_without_broadcasts, folder, joined, dealt
):
    report_df = JOBS["erase_former_users"](spark_without_broadcasts, folder)
    comparing.assert_matches_sql(report_df, folder, plain_sql("erase_former_users"))
    assert max(df.count() for df in joined) == 1 and sum(dealt) == NUM_USERS


@pytest.fixture
def spark_with_many_users(spark) -> SparkSession:
    """Return a session whose broadcast threshold fits the test banners and campaigns, but not the users."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2000")
    return session


def test_mart_adds_dimension_columns_after_shuffles(
    spark_with_many_users, folder, joined
):
    mart_df = JOBS["impression_mart"](spark_with_many_users, folder)
    comparing.assert_matches_sql(mart_df, folder, plain_sql("impression_mart"))
    assert [set(df.columns) for df in joined] == [set(IMPRESSIONS.field_names)]


def test_click_features_are_added_after_the_shuffle(
    spark_with_many_users, folder, joined
):
    JOBS["click_probability_model"](spark_with_many_users, folder)
    assert ["banner_id_lifts" in df.columns for df in joined] == [False, False]


def test_state_store_uses_rocksdb_and_scales_partitions_with_input_size(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1024)
    monkeypatch.setattr(sizing, "INPUT_BYTES_PER_SHUFFLE_TASK", 512)
    session = spark.newSession()
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    session.conf.unset(provider_key)
    job = impressions.CampaignMetrics(
        session, Loaded(session, folder).campaigns(), str(tmp_path / "job")
    )
    job.catch_up(*job.feeds(folder, IMPRESSIONS))
    comparing.assert_matches_sql(
        job.current(), folder, plain_sql("stream_campaign_metrics")
    )
    assert "RocksDB" in Path(job.location, "progress/offsets/0").read_text()
    assert len(list(Path(job.location, "progress/state/0").glob("[0-9]*"))) > 8
    assert (
        session.conf.get(provider_key, None),
        session.conf.get("spark.sql.shuffle.partitions"),
    ) == (None, "8")


def test_merge_shuffles_only_rows_with_matching_keys(spark, folder, dealt):
    metrics_df = JOBS["update_campaign_metrics"](spark, folder)
    comparing.assert_matches_sql(
        metrics_df, folder, plain_sql("update_campaign_metrics")
    )
    assert dealt == [NUM_USERS, 1]


def test_exposed_day_expansion_uses_fixed_partition_count(spark):
    views_df = create_local_df(
        spark, [("U1", "C1", -3)], "user_id string, campaign_id string, day_no int"
    )
    users_schema = (
        "user_id string, segment string, activity long, install int, first_order int"
    )
    users_df = create_local_df(spark, [("U1", "young", 1, None, None)], users_schema)
    assert "REPARTITION_BY_NUM" in comparing.get_query_plan(
        _count_exposed_days(views_df, users_df, timedelta(days=7))
    )
