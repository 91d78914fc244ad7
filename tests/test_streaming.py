"""Tests that streaming jobs produce the same tables regardless of batching, failures and restarts."""

from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow
import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from bannerlake.jobs import JOBS
from bannerlake.plain_sql import plain_sql
from bannerlake.plans.loaded import Loaded
from bannerlake.streaming import conversions, impressions, intake
from bannerlake.streaming.job import StatefulJob, StreamJob
from bannerlake.tables import ACTIONS, FACTS, IMPRESSIONS, INSTALLS, Table
from bannerlake.workspace import new_folder
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from tests.feeds import impression, write_rows
from tests.golden import write_exports
from tests.runs import Input, Result

# Job name -> (job class, input feeds). An empty feed list means the job reads the CSV exports.
STREAMS = {
    "stream_load_impressions": (impressions.ImpressionLoad, [IMPRESSIONS]),
    "stream_campaign_metrics": (impressions.CampaignMetrics, [IMPRESSIONS]),
    "stream_hourly_banner_delivery": (impressions.HourlyBannerDelivery, [IMPRESSIONS]),
    "stream_impression_sessions": (impressions.ImpressionSessions, [IMPRESSIONS]),
    "stream_click_install_matches": (
        conversions.ClickInstallMatches,
        [IMPRESSIONS, INSTALLS],
    ),
    "stream_user_milestones": (conversions.UserMilestones, FACTS),
    "stream_export_ingest": (intake.ExportIngest, []),
    "stream_late_impressions": (intake.LateImpressions, []),
}


def crash_and_resume(name: str, source: Input) -> tuple[StreamJob, Result]:
    """Fail a job after its second batch is written but before Spark commits it, then rerun it to completion."""
    spark, folder = source
    job_cls, tables = STREAMS[name]
    job_kwargs = (
        {"campaigns": Loaded(spark, folder).campaigns()}
        if job_cls is impressions.CampaignMetrics
        else {}
    )
    job = job_cls(spark, location=new_folder(spark, name), **job_kwargs)

    def process_batch_then_fail(batch_df, batch_id):
        job_cls.absorb(job, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("made-up power cut")

    job.absorb = process_batch_then_fail
    with pytest.raises(StreamingQueryException, match="made-up power cut"):
        job.catch_up(*job.feeds(folder, *tables) or [job.exports(folder)])
    return job, Result.of(JOBS[name](spark, folder, location=job.location))


@pytest.fixture(scope="module")
def resumed(runs, inputs) -> Callable[[str], tuple[StreamJob, Result]]:
    tasks = {
        name: partial(crash_and_resume, name, inputs["awkward"]) for name in STREAMS
    }
    for name in STREAMS:
        runs.announce(name, tasks[name])
    return lambda name: runs.outcome(name, tasks[name])


@pytest.mark.parametrize("name", [name for name in STREAMS if plain_sql(name)])
def test_resumed_stream_processes_records_exactly_once(resumed, inputs, name):
    _, result = resumed(name)
    assert_matches_sql(result, inputs["awkward"].folder, plain_sql(name))


def test_resumed_load_keeps_one_intact_row_per_impression(resumed, inputs):
    folder = inputs["awkward"].folder
    _, result = resumed("stream_load_impressions")
    expected_keys = sql_rows(
        folder, "SELECT banner_id, user_id, event_timestamp FROM loaded_impressions"
    )
    assert_same_rows(
        [(banner, user, time) for banner, _, user, time, *_ in result.rows],
        expected_keys,
    )
    assert set(result.rows) <= set(
        sql_rows(folder, "SELECT *, DATE '2024-06-01' FROM typed_impressions")
    )


def test_ingest_routes_all_records_and_quarantines_invalid_files(resumed):
    job, log = resumed("stream_export_ingest")
    for name, sink in job.staging.items():
        assert (
            sink.finished().count()
            == sum(row_count for _, table, _, _, row_count in log.rows if table == name)
            > 0
        )
    reasons = dict(collect_rows(job.refused.finished().select("file_id", "reason")))
    assert set(reasons) == {
        file_id for file_id, _, accepted, *_ in log.rows if not accepted
    } and all(reasons.values())


def test_late_and_null_timestamp_records_go_to_side_output(resumed):
    job, metrics = resumed("stream_late_impressions")
    assert (
        job.timely.finished().count()
        == sum(on_time for _, on_time, *_ in metrics.rows)
        > 0
    )
    assert (
        job.delayed.finished().count()
        == sum(late + null_time for _, _, late, null_time, _ in metrics.rows)
        > 0
    )


def deliver(spark, job: str, folder: Path, name: str, *rows: tuple) -> list[tuple]:
    """Add a file to the impression source directory, run the job and return its sorted output rows."""
    write_rows(
        folder / f"{IMPRESSIONS.feed}.parquet" / f"{name}.parquet",
        IMPRESSIONS.feed,
        rows,
    )
    return sorted(
        collect_rows(JOBS[job](spark, str(folder), location=str(folder / "job")))
    )


def test_late_row_merges_two_sessions_across_midnight(spark, tmp_path):
    evening = datetime(2024, 3, 1, 23, 35)
    morning = datetime(2024, 3, 2, 0, 35)
    run_sessions = partial(deliver, spark, "stream_impression_sessions", tmp_path)
    initial_sessions = run_sessions(
        "first", impression("U1", evening), impression("U1", morning)
    )
    assert initial_sessions == [
        ("U1", evening, evening, 1, 0),
        ("U1", morning, morning, 1, 0),
    ]
    assert run_sessions("late", impression("U1", "2024-03-02 00:05")) == [
        ("U1", evening, morning, 3, 0)
    ]
    assert run_sessions("corrected", impression("U1", evening, flag=1)) == [
        ("U1", evening, morning, 3, 1)
    ]


def test_corrected_record_moves_impression_to_another_campaign(spark, tmp_path):
    write_rows(
        tmp_path / "raw_campaigns.parquet",
        "raw_campaigns",
        [("C1", "5", None, None), ("C2", "7", None, None)],
    )
    run_metrics = partial(deliver, spark, "stream_campaign_metrics", tmp_path)
    assert run_metrics("first", impression("U1", "2024-03-01")) == [
        ("C1", 1, 0, 5000, 0),
        ("C2", 0, 0, 0, 0),
    ]
    corrected_row = impression("U1", "2024-3-1T00:00", campaign="C2", flag=1)
    assert run_metrics("corrected", corrected_row) == [
        ("C1", 0, 0, 0, 0),
        ("C2", 1, 1, 7000, 7),
    ]


@pytest.mark.parametrize(
    "job", ["stream_hourly_banner_delivery", "stream_impression_sessions"]
)
def test_replayed_uncommitted_batch_is_not_double_counted(
    spark, tmp_path, monkeypatch, job
):
    original_absorb = StatefulJob.absorb

    def process_batch_then_fail(*args):
        original_absorb(*args)
        raise OSError("made-up power cut")

    impression_row = impression("U1", "2024-03-01 10:00", flag=1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up power cut"
    ):
        patch.setattr(StatefulJob, "absorb", process_batch_then_fail)
        deliver(spark, job, tmp_path, "first", impression_row)
    assert [
        row[-2:] for row in deliver(spark, job, tmp_path, "resent", impression_row)
    ] == [(1, 1)]


def test_files_added_between_runs_are_ingested_once(spark, tmp_path):
    for day, expected_file_count in (("monday", 6), ("tuesday", 12)):
        write_exports(tmp_path / "export_files" / day)
        log_df = intake.stream_export_ingest(
            spark, str(tmp_path), str(tmp_path / "job")
        )
        assert (
            log_df.filter("accepted AND records_kept > 0").count()
            == log_df.count()
            == expected_file_count
        )


FEED_STREAMS = [name for name, (_, tables) in STREAMS.items() if tables]
CAMPAIGN = ("C1", "5", None, None)


def build_fact_rows(user_id: str) -> dict[Table, tuple]:
    """Return one row per fact feed, with a null town in the impression row."""
    impression_row = (*impression(user_id, "2024-03-01 10:00")[:7], None, "1")
    return {
        IMPRESSIONS: impression_row,
        INSTALLS: (user_id, "2024-03-01 11:00", "x"),
        ACTIONS: (user_id, "2024-03-02", "x"),
    }


def write_csv_row(folder: Path, table: Table, name: str, row: dict) -> None:
    (folder / table.file_name).mkdir(exist_ok=True)
    (folder / table.file_name / f"{name}.csv").write_text(
        f"{';'.join(row).upper()}\n{';'.join(row.values())}\n"
    )


def write_parquet_row(folder: Path, table: Table, name: str, row: dict) -> None:
    (folder / f"{table.feed}.parquet").mkdir(exist_ok=True)
    pyarrow.parquet.write_table(
        pyarrow.Table.from_pylist([row]),
        folder / f"{table.feed}.parquet" / f"{name}.parquet",
    )


def test_job_initialized_on_empty_directory_reads_fifty_files_in_one_batch(
    spark, tmp_path
):
    source_dir = tmp_path / f"{IMPRESSIONS.feed}.parquet"
    source_dir.mkdir()
    job = impressions.ImpressionLoad(spark)
    streams = job.feeds(str(tmp_path), IMPRESSIONS)
    for i in range(50):
        write_rows(
            source_dir / f"{i}.parquet",
            IMPRESSIONS.feed,
            [impression(f"U{i}", "2024-03-01")],
        )
    job.catch_up(*streams)
    assert (job.current().count(), job.facts.last_batch()) == (50, 0)


def test_compaction_drops_retracted_sessions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("bannerlake.streaming.job.BATCHES_BETWEEN_COMPACTIONS", 2)
    for minute in range(3):
        impression_row = impression("U1", datetime(2024, 3, 1, 10, minute))
        write_rows(
            tmp_path / f"{IMPRESSIONS.feed}.parquet" / f"{minute}.parquet",
            IMPRESSIONS.feed,
            [impression_row],
        )
    job = impressions.ImpressionSessions(spark)
    job.catch_up(*job.feeds(str(tmp_path), IMPRESSIONS, batch_bytes=1))
    assert collect_rows(job.current()) == [
        ("U1", datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 10, 2), 3, 0)
    ]
    assert_same_rows(
        job.visits.read().select("batch_id", "impressions", "sign"),
        [(1, 2, 1), (2, 2, -1), (2, 3, 1)],
    )
