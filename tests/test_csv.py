"""Tests for reading CSV exports from files and from a table of file contents."""

import csv
import io
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bannerlake.files import HadoopFileSystem
from bannerlake.quality.monitoring import resent_export_files
from bannerlake.sources.csv_files import CsvHints, read_header_records, read_csv_feed
from bannerlake.sources.exports import (
    align_export_records,
    check_export_columns,
    feed_records,
    read_csv_exports,
    unpack_exports,
)
from bannerlake.sources.feeds import read_feed, read_feeds
from bannerlake.sources.headers import (
    HeaderError,
    clean_header,
    clean_header_value,
    match_headers,
)
from bannerlake.tables import FEEDS, INSTALLS, TABLES
from tests.comparing import assert_same_rows, evaluate, get_query_plan, collect_rows
from tests.feeds import write_feeds
from tests.golden import write_exports

NOON = datetime(2024, 6, 1, 12)
HEADERS = {
    "is_clicked (0/1)": "is_clicked_0_1",
    "Source (баннер / органика / другое)": "Source_баннер_органика_другое",
    "__a  b__": "a_b",
    "№ ½": "½",
    "???": "???",
}


def test_header_cleaning_matches_in_python_and_spark(spark):
    cases = HEADERS | {clean: clean for clean in HEADERS.values()}
    assert {raw: clean_header(raw) for raw in cases} == cases
    assert evaluate(spark, clean_header_value, cases) == cases


def test_header_validation_reports_all_errors():
    with pytest.raises(HeaderError) as exc_info:
        match_headers(["user id", "USER-ID", "comment"], INSTALLS)
    for message in (
        "unknown column 'comment'",
        "'user id' and 'USER-ID'",
        "missing column install_timestamp",
    ):
        assert message in str(exc_info.value)


def test_parses_csv_dialect_edge_cases(spark, tmp_path):
    lines = [
        "user_id;install_timestamp;source",
        ' ;"";NULL',
        "",
        "short",
        "a;b;c;extra",
        '"x;""y""";\\n;"two\nlines"',
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines), "utf-8-sig")
    assert_same_rows(
        read_csv_feed(spark, str(tmp_path / "odd.csv"), INSTALLS),
        [
            (" ", None, "NULL"),
            ("short", None, None),
            ("a", "b", "c"),
            ('x;"y"', "\\n", "two\nlines"),
        ],
    )


@pytest.fixture
def mixed_folder(tmp_path) -> str:
    (tmp_path / "day 1.csv").write_bytes(
        b"user_id;install_timestamp;source\r\nU1;T1;S1\r\n"
    )
    (tmp_path / "day 2.csv").write_text("(Install timestamp);USER_ID\nT2;U2\n")
    (tmp_path / "day 3.csv").write_text("")
    return str(tmp_path)


def test_maps_columns_using_per_file_headers(spark, mixed_folder):
    assert_same_rows(
        read_csv_feed(spark, mixed_folder, INSTALLS),
        [("U1", "T1", "S1"), ("U2", "T2", None)],
    )


@pytest.mark.parametrize(
    "header", ["user_id;install_timestamp", "USER ID;install_timestamp"]
)
def test_file_name_is_not_treated_as_glob(spark, tmp_path, header):
    (tmp_path / "day1.csv").write_text("user_id;install_timestamp\nU1;T1\n")
    (tmp_path / "day[1].csv").write_text(f"{header}\nU2;T2\n")
    assert_same_rows(
        read_csv_feed(spark, str(tmp_path), INSTALLS),
        [("U1", "T1", None), ("U2", "T2", None)],
    )


def test_reads_long_header_without_scanning_entire_file(spark, tmp_path, monkeypatch):
    header = 'a;"two\nlines";' + "я" * 5000
    (tmp_path / "long.csv").write_text(
        f"\n\n{header}\n" + "1;2;3\n" * 500_000, "utf-8-sig"
    )
    read_sizes = []
    original_first_bytes = HadoopFileSystem.first_bytes
    monkeypatch.setattr(
        HadoopFileSystem,
        "first_bytes",
        lambda *args: read_sizes.append(args[-1]) or original_first_bytes(*args),
    )
    assert (
        read_header_records(spark, [str(tmp_path / "long.csv")]) == [header]
        and sum(read_sizes) < 100_000
    )


def test_incorrect_one_header_hint_fails_instead_of_swapping_columns(
    spark, mixed_folder
):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_feed(
            spark, mixed_folder, INSTALLS, CsvHints(one_header=True)
        ).collect()


def test_single_line_feed_is_split_into_multiple_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    (tmp_path / INSTALLS.file_name).write_text(
        "user_id;install_timestamp\n" + "U1;2024-03-01\n" * 2000
    )
    feed_df = read_feed(
        session, str(tmp_path), INSTALLS.feed, CsvHints(single_line=(INSTALLS.name,))
    )
    assert feed_df.rdd.getNumPartitions() > 1 and feed_df.count() == 2000


def test_only_follow_up_feeds_are_optional(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=INSTALLS.file_name):
        read_feeds(spark, str(tmp_path), [INSTALLS.feed])
    assert list(read_feeds(spark, write_exports(tmp_path), FEEDS)) == [
        table.feed for table in TABLES
    ]


@given(
    st.lists(
        st.lists(st.text('a я;"\n\\😀', max_size=8), min_size=3, max_size=3),
        min_size=20,
    ),
    st.booleans(),
)
def test_values_round_trip_through_python_csv_writer(
    spark, tmp_path_factory, records, crlf
):
    buffer = io.StringIO()
    csv.writer(
        buffer, delimiter=";", lineterminator="\r\n" if crlf else "\n"
    ).writerows([["x", "y", "z"], *records])
    input_dir = write_feeds(
        tmp_path_factory.mktemp("csv"),
        export_files=[(7, "any.csv", NOON, buffer.getvalue())],
    )
    numbered_records = [
        (record_number, enumerate(record, 1))
        for record_number, record in enumerate(records, 1)
    ]
    expected = [
        (7, record_number, position, value or None)
        for record_number, fields in numbered_records
        for position, value in fields
    ]
    assert_same_rows(read_csv_exports(spark, input_dir), expected)


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path, export_files=[(1, "any.csv", NOON, 'x\n"' + 'a"";\n' * 100_000 + '"')]
    )
    assert collect_rows(read_csv_exports(spark, input_dir)) == [
        (1, 1, 1, 'a";\n' * 100_000)
    ]


def test_rejected_exports_are_reported_with_reason(spark, tmp_path):
    contents = ["user_id;install_timestamp\nU1;T1", "user_id;USER ID;note\nU2;U2;x"]
    files = [
        (file_id, INSTALLS.file_name, NOON, content)
        for file_id, content in enumerate(contents)
    ]
    input_dir = write_feeds(tmp_path, export_files=files)
    rejects_path = str(tmp_path / "refused")
    assert collect_rows(
        align_export_records(spark, input_dir, INSTALLS, rejects_path)
    ) == [(0, "U1", "T1", None)]
    reason = 'unknown headers: ["note"]; repeated columns: ["user_id"]; missing required: ["install_timestamp"]'
    assert collect_rows(
        spark.read.parquet(rejects_path).select("file_id", "reason")
    ) == [(1, reason)]


@pytest.mark.parametrize("form", ["table", "dropped files"])
def test_unpack_separates_rejected_files_from_valid_records(spark, tmp_path, form):
    exports = [
        (INSTALLS.file_name, "user_id;install_timestamp\nU1;T1\n;\n"),
        (INSTALLS.file_name, "user_id;install_timestamp\n"),
        (INSTALLS.file_name, "user_id\nU2\nU3\n"),
        ("notes.csv", "x\n"),
    ]
    if form == "table":
        write_feeds(
            tmp_path,
            export_files=[
                (file_id, file_name, NOON, content)
                for file_id, (file_name, content) in enumerate(exports)
            ],
        )
    else:
        for file_id, (file_name, content) in enumerate(exports):
            (drop_dir := tmp_path / "export_files" / str(file_id)).mkdir(parents=True)
            (drop_dir / file_name).write_text(content)
    records_df = unpack_exports(spark, str(tmp_path), str(tmp_path / "refused"))
    assert records_df.count() == 2
    assert_same_rows(
        feed_records(records_df, INSTALLS), [("U1", "T1", None), (None, None, None)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "refused")).select("file_name", "reason"),
        [
            (INSTALLS.file_name, 'missing required: ["install_timestamp"]'),
            ("notes.csv", "unknown file name"),
        ],
    )


def test_reads_exports_from_drop_folder(spark, tmp_path):
    for day in ("monday", "tuesday"):
        write_exports(tmp_path / "export_files" / day)
    validation_df = check_export_columns(spark, str(tmp_path))
    assert_same_rows(
        validation_df.select("table_name", "accepted"),
        [(table.name, True) for table in TABLES] * 2,
    )
    assert validation_df.select("file_id").distinct().count() == 12
    assert resent_export_files(spark, str(tmp_path)).count() == 6


def test_drop_folder_matches_table_input_and_uses_csv_scan_without_shuffle(
    spark, tmp_path
):
    drop_dir = tmp_path / "files" / "export_files" / "[day] 1"
    write_exports(drop_dir)
    edge_case_csv = (
        '\nx;y;z\n ;"";NULL\n\nshort\na;b;c;extra\n"x;""y""";\\n;"two\nlines"'
    )
    (drop_dir / "odd.csv").write_text(edge_case_csv, "utf-8-sig")
    export_rows = [
        (file_id, path.name, NOON, path.read_bytes().decode())
        for file_id, path in enumerate(drop_dir.iterdir())
    ]
    input_dirs = str(tmp_path / "files"), write_feeds(
        tmp_path / "table", export_files=export_rows
    )
    for job in (read_csv_exports, align_export_records):
        from_files_df, from_table_df = (
            job(spark, input_dir).drop("file_id") for input_dir in input_dirs
        )
        assert_same_rows(from_files_df, from_table_df)
    assert "Scan csv" in get_query_plan(
        from_files_df
    ) and "hashpartitioning" not in get_query_plan(from_files_df)
