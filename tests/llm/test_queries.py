"""Tests the built-in queries on the sample tables against reference SQL, brute-force results and held-out labels."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet
import pytest
from tokenizers import Tokenizer

from bannerlake.llm import queries, statements
from bannerlake.llm.tokenizing import TOKEN_DTYPE, read_tokenizer
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.test_simhash import plain_fingerprint


def column_by_id(data_dir: str, table: str, column: str) -> dict:
    columns = pyarrow.parquet.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns[column]))


@pytest.fixture(scope="module")
def sample(inputs):
    return inputs["sample"]


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return column_by_id(sample.folder, "documents", "text")


def test_nearest_embeddings(sample):
    assert_matches_sql(
        queries.nearest_embeddings(*sample),
        sample.folder,
        statements.NEAREST_EMBEDDINGS_SQL,
    )


def test_page_archive_round_trip(sample):
    assert_matches_sql(
        queries.page_archive_round_trip(*sample),
        sample.folder,
        statements.ARCHIVED_PAGES_SQL,
    )


def test_source_mix_meets_every_target(sample):
    source_totals_df = (
        queries.source_mix(*sample).groupBy("source", "target").sum("taken")
    )
    assert all(
        abs(sampled_words - target) <= 16
        for _, target, sampled_words in collect_rows(source_totals_df)
    )


def test_packed_pieces_cover_every_token_with_little_padding(sample, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    token_ids_by_doc = {
        doc_id: np.array([*encoding.ids, 0], TOKEN_DTYPE)
        for doc_id, encoding in zip(texts, encodings)
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in sorted(
        collect_rows(queries.packed_pieces(*sample))
    ):
        assert (start, doc_tokens) == (
            doc_offsets[doc_id],
            len(token_ids_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(token_ids_by_doc[doc_id][start : start + length])
        doc_offsets[doc_id] += length
        sequence_lengths[sequence_id] += length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in token_ids_by_doc.items()
    }
    assert max(
        sequence_lengths.values()
    ) <= 1024 and sequence_lengths.total() > 0.975 * 1024 * len(sequence_lengths)


def test_quality_scores_on_held_out_labels(sample):
    labels = column_by_id(sample.folder, "labels", "quality")
    rows = collect_rows(queries.quality_scores(*sample))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 5 == 0
        ) and predicted == (score >= 0.3)
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, held_out, _, predicted in rows
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_fingerprints_are_formatted_as_hex(sample, texts):
    result_df = queries.fingerprint_groups(*sample).select("doc_id", "fingerprint")
    assert_same_rows(
        result_df,
        [
            (doc_id, f"{plain_fingerprint(text) % 2**64:016x}")
            for doc_id, text in texts.items()
        ],
    )


def test_drops_recurring_lines_and_keeps_unique_lines(sample, texts):
    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[line].add(doc_id)
    retained_lines = {
        line
        for *_, text in collect_rows(queries.documents_without_boilerplate(*sample))
        for line in text.split("\n")
    }
    unique_lines = {line for line, ids in doc_ids_by_line.items() if len(ids) == 1}
    assert not [line for line in retained_lines if len(doc_ids_by_line[line]) >= 3]
    assert len(unique_lines & retained_lines) >= 0.99 * len(unique_lines)


def test_detects_licenses_in_documents_with_notices(sample, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if "License" in text or "All rights reserved" in text
    }
    licenses_by_doc = {
        doc_id: licenses
        for doc_id, licenses, *_ in collect_rows(queries.document_licenses(*sample))
        if licenses
    }
    assert licenses_by_doc.keys() == expected_ids and not [
        doc_id for doc_id, licenses in licenses_by_doc.items() if "Unknown" in licenses
    ]
