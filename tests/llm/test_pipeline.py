"""End-to-end tests that run each corpus pipeline stage on the output of the previous stage."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bannerlake.llm.tokenizing import TOKEN_DTYPE, read_tokenizer
from bannerlake.workspace import create_local_df, save
from tests.llm.corpus import (
    DOCUMENTS,
    random_prose,
    random_sentence,
    with_conflicting_columns,
)
from tests.llm.test_quality import low_quality_text

RANDOM = Random(0)
FOOTER = "Subscribe to our letter for more."
CLEAN = {doc_id: random_prose(RANDOM, 12) for doc_id in range(120)} | {
    120: random_sentence(RANDOM, 9) + random_prose(RANDOM, 900)
}
LOW_QUALITY = {doc_id: low_quality_text(RANDOM) for doc_id in range(200, 240)}
# Line deduplication empties the exact duplicates; the copy with different line breaks is handled by SimHash.
DUPLICATES = {
    300: CLEAN[1],
    301: CLEAN[1],
    302: CLEAN[120].replace("\n", " ") + " Extra.",
}
TEXTS = (
    {doc_id: text + f"\n{FOOTER}" * (doc_id % 3 == 0) for doc_id, text in CLEAN.items()}
    | LOW_QUALITY
    | DUPLICATES
)


def write_tables(spark, data_dir, docs: list[tuple], labels: list[tuple]) -> str:
    with_conflicting_columns(create_local_df(spark, docs, DOCUMENTS)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    rows = [
        (doc_id, text, "xx", ["a", "b", "c", None][doc_id % 4], len(text))
        for doc_id, text in TEXTS.items()
    ]
    rows += [
        rows[2],
        (400, None, None, None, None),
        (401, "", "xx", "a", 0),
        (None, random_prose(RANDOM, 12), "xx", "a", 1),
    ]
    labels = [(doc_id, int(doc_id in CLEAN)) for doc_id in [*CLEAN, *LOW_QUALITY]]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = save(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        results[name] = docs.collect()
    return results


def texts_by_id(rows: list) -> dict[int, str]:
    return {row.doc_id: row.text for row in rows if row.text and row.doc_id is not None}


def test_intermediate_stages_return_document_schema(after):
    for rows in list(after.values())[:-1]:
        assert tuple(rows[0].asDict()) == corpus_pipeline.COLUMNS
    assert all(row.n_chars == len(row.text) for row in after["source_mixing"])


def test_quality_classifier_drops_low_quality_documents(after):
    assert (
        texts_by_id(after["quality_classifier"]).keys()
        == CLEAN.keys() | DUPLICATES.keys()
    )


def test_line_dedup_keeps_boilerplate_only_in_first_document(after):
    assert texts_by_id(after["line_dedup"]) == CLEAN | {
        0: TEXTS[0],
        302: DUPLICATES[302],
    }


def test_near_dedup_keeps_one_document_per_group(after):
    assert sorted(
        row.doc_id for row in after["simhash_near_dedup"] if row.text
    ) == sorted(CLEAN)


def test_source_mixing_matches_target_proportions(after):
    input_counts, mixed_counts = (
        Counter(row.source for row in after[stage] for _ in (row.text or "").split())
        for stage in ("simhash_near_dedup", "source_mixing")
    )
    targets = {
        source: input_counts.total() * weight / 13
        for source, weight in {"a": 5, "b": 2, "c": 1, None: 5}.items()
    }
    assert dict(mixed_counts) == pytest.approx(targets, abs=16)


def test_sequences_decode_to_the_mixed_documents(after):
    pieces = sorted(
        after["packing"], key=lambda piece: (piece.sequence_id, piece.offset)
    )
    ids = np.frombuffer(
        b"".join(piece.token_ids for piece in pieces), TOKEN_DTYPE
    ).tolist()
    tokenizer = Tokenizer.from_str(read_tokenizer())
    mixed_rows = sorted((row.doc_id, row.text) for row in after["source_mixing"])
    assert tokenizer.decode(ids) == "".join(
        text + tokenizer.decode([0]) for _, text in mixed_rows
    )


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
