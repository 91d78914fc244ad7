"""Tests for the full refresh from CSV files: storage, validation and failure recovery."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bannerlake.plans.loads import load_campaigns, load_installs, load_users
from bannerlake.plans.staging import stage
from bannerlake.reports.audience import reach_frequency
from bannerlake.sinks.catalog import CatalogStore, SchemaConflictError
from bannerlake.sources.feeds import read_feed
from bannerlake.tables import CAMPAIGNS, INSTALLS, USERS
from bannerlake.workspace import unique_name
from tests.comparing import get_query_plan, collect_rows
from tests.feeds import write_feeds
from tests.golden import write_exports

DAY = date(2024, 6, 1)
NEXT_DAY = date(2024, 6, 2)


def create_store(spark, location) -> CatalogStore:
    return CatalogStore(spark, f"test_{unique_name()}", str(location))


@pytest.fixture(scope="module")
def golden(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("golden"))


def test_row_with_multiple_validation_errors_is_counted_once(spark, tmp_path, caplog):
    input_dir = write_exports(
        tmp_path, {USERS: f"U1;{'я' * 51};basic;;\nU4;{'я' * 50};basic;;\n"}
    )
    snapshot = stage(
        read_feed(spark, input_dir, USERS.feed), USERS, DAY, str(tmp_path / "staged")
    )
    assert (snapshot.bad_rows, snapshot.faults) == (
        2,
        {"segment too long": 1, "user_id repeated": 2},
    )
    store = CatalogStore.empty(spark)
    assert (
        load_users(spark, input_dir, DAY, store).count(),
        store.read(USERS).count(),
    ) == (5, 0)
    assert "Refused cd_user" in caplog.text and "user_id repeated in 2" in caplog.text


def test_campaign_load_is_rejected_when_cpm_overflows(spark, tmp_path, caplog):
    store = CatalogStore.empty(spark)
    load_campaigns(
        spark, write_exports(tmp_path, {CAMPAIGNS: "C9;10000000000;;\n"}), DAY, store
    )
    assert store.read(CAMPAIGNS).isEmpty()
    assert "calculated_cpm out of range in 1" in caplog.text


def test_failed_write_is_retried_once_and_its_output_is_not_reused(
    spark, golden, tmp_path, caplog
):
    raw_df = read_feed(spark, golden, INSTALLS.feed)
    failing_df = raw_df.withColumn(
        "source", F.raise_error("made-up disk fault").cast("string")
    )
    with pytest.raises(Exception, match="made-up disk fault"):
        stage(failing_df, INSTALLS, DAY, str(tmp_path))
    assert caplog.text.count("is tried once more") == 1
    assert stage(raw_df, INSTALLS, DAY, str(tmp_path)).rows(spark).count() == 3


def test_snapshot_is_not_reused_when_run_date_or_input_files_change(spark, tmp_path):
    def stage_and_collect(run_date: date) -> list[tuple]:
        snapshot = stage(
            read_feed(spark, str(tmp_path), INSTALLS.feed),
            INSTALLS,
            run_date,
            str(tmp_path / "nightly"),
        )
        return collect_rows(snapshot.rows(spark).select("user_id", "processing_date"))

    write_feeds(tmp_path, raw_installs=[("U1", None, None)])
    assert (stage_and_collect(DAY), stage_and_collect(NEXT_DAY)) == (
        [("U1", DAY)],
        [("U1", NEXT_DAY)],
    )
    write_feeds(tmp_path, raw_installs=[("U2", None, None)])
    assert stage_and_collect(NEXT_DAY) == [("U2", NEXT_DAY)]


def test_stores_share_data_by_location_and_reject_conflicting_schema_location(
    spark, golden, tmp_path
):
    store = create_store(spark, tmp_path / "first store")
    colocated_store = create_store(spark, tmp_path / "first store")
    colocated_store.create_tables(INSTALLS)
    load_installs(spark, golden, DAY, store)
    with pytest.raises(SchemaConflictError, match="first store"):
        CatalogStore(spark, store.schema, str(tmp_path / "second"))
    reopened_store = CatalogStore(spark, store.schema, str(tmp_path / "first store"))
    assert (
        reopened_store.read(INSTALLS).count()
        == colocated_store.read(INSTALLS).count()
        == 3
    )
