"""Tests that large CSV files are split across tasks and match an unsplit read. All data is synthetic."""

import gzip
import random
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from bannerlake.sources import csv_files
from bannerlake.sources.csv_files import DIALECT, CsvHints, read_csv_feed
from bannerlake.tables import INSTALLS
from tests.comparing import assert_same_rows, largest_partition_share, get_query_plan

HEADER = "user_id;install_timestamp;source"


@pytest.fixture
def session(spark, monkeypatch) -> SparkSession:
    """Return a session that treats a file of a few hundred bytes as large."""
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "512")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def read_multiline_csv(spark: SparkSession, input_dir: Path) -> DataFrame:
    return spark.read.csv(
        str(input_dir), INSTALLS.raw_schema, multiLine=True, **DIALECT
    )


@pytest.mark.parametrize("source", ["one; line", "two;\nlines"])
def test_large_file_is_split_across_partitions(session, tmp_path, source):
    path = tmp_path / "day [1].csv"
    path.write_text(f"{HEADER}\n" + "".join(f'U{i};T;"{source}"\n' for i in range(400)))
    feed_df = read_csv_feed(session, str(path), INSTALLS)
    assert largest_partition_share(feed_df) < 0.5
    assert_same_rows(feed_df, [(f"U{i}", "T", source) for i in range(400)])
    assert len(feed_df.inputFiles()) == 1 and (
        "Exchange" in get_query_plan(feed_df)
    ) == ("\n" in source)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_matches_unsplit_read(session, tmp_path, line_end):
    # Synthetic edge cases: stray quotes, blank lines, and a field that spans blocks and looks like records.
    plain_fields = ["", " ", "я😀", '5" wide', '"a"b', '"a" "b', ' "', "\\", "#"]
    quoted_fields = [
        '""',
        '""""',
        '"\n"',
        '";\n\n;"',
        '"a""\n""b"',
        '"\n"x"',
        '"a\rb"',
        '"a\r\nb"',
    ]
    rng = random.Random(1)
    records = [
        ";".join(rng.choices(plain_fields + quoted_fields, k=rng.randint(1, 4)))
        for _ in range(400)
    ]
    records[200:200] = ['U1;"' + "U2;T;S\n" * 300 + '";S', 'U3;a\uffffb;"c;\uffff"']
    (tmp_path / "odd.csv").write_bytes(
        line_end.join(["", HEADER, *records]).encode("utf-8-sig")
    )
    assert_same_rows(
        read_csv_feed(session, str(tmp_path), INSTALLS),
        read_multiline_csv(session, tmp_path),
    )


@pytest.mark.parametrize("odd_line", [" ", "U2;a\rb;S"])
def test_reads_directory_with_both_split_and_unsplit_files(session, tmp_path, odd_line):
    text = f"{HEADER}\n" + "".join(f"U{i};T;S\n" for i in range(100))
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_bytes(f"{text}{odd_line}\n".encode())
    (tmp_path / "small.csv").write_text(f"{HEADER}\nU1;T;S\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    (tmp_path / "returns.csv").write_bytes(text.replace("\n", "\r").encode())
    (tmp_path / "windows.csv").write_bytes(text.replace("\n", "\r\n").encode())
    assert_same_rows(
        read_csv_feed(session, str(tmp_path), INSTALLS),
        read_multiline_csv(session, tmp_path),
    )


def test_one_header_hint_fails_on_large_file_with_mismatched_header(session, tmp_path):
    (tmp_path / "day1.csv").write_text(f"{HEADER}\nU1;T;S\n")
    (tmp_path / "day2.csv").write_text(
        "source;user_id;install_timestamp\n" + '"two\nlines";U2;T\n' * 100
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_feed(
            session, str(tmp_path), INSTALLS, CsvHints(one_header=True)
        ).collect()
