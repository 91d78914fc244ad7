"""Tests for the command-line interface."""

import pytest

from bannerlake.cli import build_parser, main
from bannerlake.jobs import JOBS
from bannerlake.tables import USERS
from bannerlake.workspace import unique_name
from tests.comparing import assert_same_rows
from tests.golden import write_exports


def store_options(base_dir) -> list[str]:
    """Return store options with a schema not yet registered in the catalog, simulating a new process."""
    return ["--store", str(base_dir / "store"), "--schema", f"test_{unique_name()}"]


def test_report_reads_from_refreshed_store(spark, tmp_path, capsys):
    assert (
        main(["refresh", "--input", write_exports(tmp_path), *store_options(tmp_path)])
        == 0
    )
    assert capsys.readouterr().out.count("loaded") == 6
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "run",
                "top_banners_per_campaign",
                "--places",
                "1",
                "--output",
                output_path,
                *store_options(tmp_path),
            ]
        )
        == 0
    )
    expected = [("C1", "B2"), ("C2", "B2"), ("C4", "B3"), ("C5", "B3"), ("C9", "B3")]
    assert_same_rows(
        spark.read.parquet(output_path).select("campaign_id", "banner_id"), expected
    )


def test_refresh_fails_when_table_is_rejected(spark, tmp_path, capsys):
    assert (
        main(
            [
                "refresh",
                "--input",
                write_exports(tmp_path, {USERS: "U1;;;;\n"}),
                *store_options(tmp_path),
            ]
        )
        == 1
    )
    assert "failed" in capsys.readouterr().out


def test_refresh_from_drop_folder_skips_invalid_file(spark, tmp_path, capsys):
    write_exports(tmp_path / "export_files" / "monday")
    (tmp_path / "export_files" / USERS.file_name).write_text(
        "user_id;comment\nU1;would repeat a key\n"
    )
    assert (
        main(
            [
                "refresh",
                "--input",
                str(tmp_path),
                "--export-files",
                *store_options(tmp_path),
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count("loaded") == 6


def test_run_fails_and_logs_error_when_data_is_missing(spark, tmp_path, caplog):
    assert main(["run", "reach_frequency", "--input", str(tmp_path)]) == 1
    assert main(["run", "reach_frequency", *store_options(tmp_path)]) == 1
    assert (
        "Found neither" in caplog.text and "fct_banners was never loaded" in caplog.text
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["run", "reach_frequency"],
        ["run", "frequency_cap_excess", "--input", "feeds", "--period", "soon"],
        ["refresh", "--input", "feeds", "--database"],
    ],
)
def test_rejects_missing_or_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments)


def test_parser_resolves_every_job_by_name():
    parser = build_parser()
    assert {
        name: parser.parse_args(["run", name, "--input", "feeds"]).job for name in JOBS
    } == JOBS
