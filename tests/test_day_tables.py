"""Tests that day-partitioned tables rewrite only the requested partitions and recover from interrupted writes."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from bannerlake.sinks.day_tables import (
    NULL_PARTITION_VALUE,
    BatchLog,
    DayTable,
    collect_days,
)
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows
from tests.feeds import parquet_files

SCHEMA = "value long, event_day date"
FIRST_DAY = date(2024, 3, 1)
SECOND = date(2024, 3, 2)
ROWS = [(1, FIRST_DAY), (2, SECOND), (3, None)]


def days(*values) -> set[str]:
    return {f"event_day={value}" for value in values}


def plus_ten(rows):
    return rows.withColumn("value", F.col("value") + 10)


def crash(*_):
    raise KeyboardInterrupt


def create_day_table(spark, path) -> DayTable:
    table = DayTable(spark, str(path / "table"), SCHEMA)
    table.fill_once(lambda: create_local_df(spark, ROWS, SCHEMA))
    return table


def test_collect_days_includes_adjacent_days_within_margin(spark):
    df = create_local_df(spark, ROWS, SCHEMA)
    assert collect_days(df) == days(FIRST_DAY, SECOND, NULL_PARTITION_VALUE)
    assert collect_days(df, margin=1) - collect_days(df) == days(
        "2024-02-29", "2024-03-03"
    )


def test_update_is_idempotent_and_does_not_rewrite_other_partitions(spark, tmp_path):
    create_day_table(spark, tmp_path)
    files_before = parquet_files(tmp_path)
    for _ in range(2):
        create_day_table(spark, tmp_path).revise(
            days(FIRST_DAY, NULL_PARTITION_VALUE), plus_ten, "the same change"
        )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "table")),
        [(11, FIRST_DAY), (2, SECOND), (13, None)],
    )
    assert parquet_files(tmp_path) & files_before == {
        name for name in files_before if "2024-03-02" in name
    }


def test_update_can_delete_all_rows_in_partition(spark, tmp_path):
    table = create_day_table(spark, tmp_path)
    table.revise(days(FIRST_DAY, SECOND), lambda rows: rows.filter("value > 1"))
    assert_same_rows(table.read(), ROWS[1:])


def test_duplicate_rows_are_distributed_across_write_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    duplicates_df = (
        session.range(8000, numPartitions=8)
        .select(F.lit(1).cast("long"), F.lit(FIRST_DAY))
        .toDF("value", "event_day")
    )
    DayTable(session, str(tmp_path), SCHEMA).replace_partitions(duplicates_df)
    assert (
        len(parquet_files(tmp_path)) >= 4
        and spark.read.parquet(str(tmp_path)).count() == 8000
    )


def test_interrupted_update_completes_when_table_is_reopened(
    spark, tmp_path, monkeypatch
):
    table = create_day_table(spark, tmp_path)
    monkeypatch.setattr(table, "_install", crash)
    with pytest.raises(KeyboardInterrupt):
        table.revise(days(FIRST_DAY), plus_ten)
    assert_same_rows(
        create_day_table(spark, tmp_path).read(),
        [(11, FIRST_DAY), (2, SECOND), (3, None)],
    )


def test_batch_log_appends_idempotently_and_hides_uncommitted_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    df = create_local_df(spark, ROWS, SCHEMA)
    assert log.last_batch() == -1 and log.finished().isEmpty()
    log.append(0, df)
    log.append(0, plus_ten(df))
    uncommitted_df = create_local_df(spark, [(11,)], "value long")
    uncommitted_df.write.parquet(f"{log.path}/event_day=2024-03-01/batch_id=1")
    assert_same_rows(log.finished(), ROWS)
    log.append(1, plus_ten(df))
    assert_same_rows(log.before(2, days(FIRST_DAY)), [(1, FIRST_DAY), (11, FIRST_DAY)])


@pytest.mark.parametrize(
    "day", ["event_day", "other_day"], ids=["by day", "not by day"]
)
def test_interrupted_compaction_recovers_and_merges_earlier_batches(
    spark, tmp_path, monkeypatch, day
):
    schema = f"value long, {day} date"
    log = BatchLog(spark, str(tmp_path / "log"), schema)
    for batch_id in range(3):
        log.append(batch_id, create_local_df(spark, ROWS, schema))
    monkeypatch.setattr(log, "_install", crash)
    with pytest.raises(KeyboardInterrupt):
        log.compact(
            3, lambda rows: rows.groupBy(day).agg(F.sum("value").alias("value"))
        )
    assert_same_rows(
        BatchLog(spark, log.path, schema).before(3),
        [(3, FIRST_DAY), (6, SECOND), (9, None)],
    )
    assert {batch_dir.name for batch_dir in (tmp_path / "log").rglob("batch_id=*")} == {
        "batch_id=2"
    }
