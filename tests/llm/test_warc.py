"""Tests that pages round-trip through WARC files regardless of split size or payload content."""

import base64
import gzip
import hashlib
from random import Random

import pytest

from bannerlake.llm.warc_pages import extract_archived_pages, write_warc
from bannerlake.llm.warc_reader import read_warc
from bannerlake.llm.warc_records import encode_record, open_archive
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import random_prose, with_conflicting_columns

RANDOM = Random(0)
# A synthetic record embedded in payloads, where it must not be parsed as a real record.
DECOY = encode_record(
    {"WARC-Type": "response", "Page-ID": 666}, b"not a page", compress=False
)
LONG_TEXT = random_prose(RANDOM, 1500)
# Synthetic pages: (page ID, URL, HTML, expected URL, expected ID of the page a revisit record refers to).
PAGES = [
    *(
        (
            page_id,
            f"https://site.example/{page_id}",
            random_prose(RANDOM, 6),
            f"https://site.example/{page_id}",
            None,
        )
        for page_id in range(30)
    ),
    *(
        (page_id, "https://site.example/é", "<p>copy</p>", "https://site.example/é", 59)
        for page_id in range(40, 59)
    ),
    (
        59,
        "https://site.example/a b\r\nX: y",
        "<p>copy</p>",
        "https://site.example/a%20b%0D%0AX:%20y",
        None,
    ),
    (60, None, None, "about:invalid", 61),
    (61, "", "", "about:invalid", None),
    (62, "urn:decoys", (DECOY * 40).decode()[:-4], "urn:decoys", None),
    *[(63, "urn:repeated", LONG_TEXT, "urn:repeated", None)] * 2,
    (None, "urn:no-id", LONG_TEXT, "urn:no-id", 63),
]


def make_pages_df(spark, rows):
    df = create_local_df(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    return with_conflicting_columns(df).repartition(3)


def expected_round_trip_row(page_id, _, html, url, refers_to) -> tuple:
    payload = (html or "").encode()
    type_and_payload = ("response", payload) if refers_to is None else ("revisit", None)
    return (
        page_id,
        url,
        *type_and_payload,
        len(payload),
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        refers_to,
    )


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_with_splits_smaller_than_records(spark, tmp_path, compress):
    output_dir = str(tmp_path / "new folder")
    written_files = collect_rows(
        write_warc(make_pages_df(spark, PAGES), output_dir, compress=compress)
    )
    assert sum(record_count for _, record_count in written_files) == len(PAGES)
    records_df = read_warc(spark, output_dir, split_bytes=1500)
    assert_same_rows(
        extract_archived_pages(records_df),
        [expected_round_trip_row(*page) for page in PAGES],
    )


def test_writes_standard_gzip_without_deduplicating_small_payloads(spark, tmp_path):
    write_warc(
        make_pages_df(spark, PAGES), str(tmp_path / "warc"), min_revisit_bytes=12
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in (tmp_path / "warc").iterdir()
    )
    assert content.count(b"WARC-Type: revisit\r\n") == 1 and content.count(
        b"WARC-Record-ID: "
    ) == len(PAGES)


def test_nested_gzip_members_are_candidates_but_not_read_as_records(spark, tmp_path):
    payloads = [b"first", gzip.compress(DECOY) * 30, b"last"]
    members = [
        gzip.compress(encode_record({"WARC-Type": "resource"}, payload, False), 0)
        for payload in payloads
    ]
    file_size = (tmp_path / "nested.warc.gz").write_bytes(b"".join(members))
    with open_archive(str(tmp_path / "nested.warc.gz")) as archive:
        assert (
            sum(
                bool(archive.record_at(offset))
                for offset in archive.magic_offsets(0, file_size)
            )
            == 33
        )
    records_df = read_warc(spark, str(tmp_path), split_bytes=500).select(
        "offset", "payload"
    )
    assert_same_rows(
        records_df, zip([0, len(members[0]), file_size - len(members[2])], payloads)
    )


@pytest.mark.parametrize(
    "content",
    [(DECOY * 3)[:-9], b"junk" + DECOY],
    ids=["cut short", "no record at the start"],
)
def test_corrupt_file_raises_error(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(Exception, match="damaged.warc is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_round_trips_and_existing_output_dir_is_rejected(spark, tmp_path):
    output_dir = str(tmp_path / "warc")
    assert (
        write_warc(make_pages_df(spark, []), output_dir).isEmpty()
        and extract_archived_pages(read_warc(spark, output_dir)).isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, PAGES), output_dir)
