"""Tests that sequence packing preserves all tokens in order and chooses minimum-cost splits."""

import os
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bannerlake.llm.packing import (
    SplitPenalties,
    find_optimal_splits,
    pack_documents,
    find_candidate_splits,
    explode_sequence_pieces,
)
from bannerlake.llm.tokenizing import TOKEN_DTYPE, BatchTokenizer, read_tokenizer
from bannerlake.workspace import checkpoint
from tests.comparing import assert_same_rows, largest_partition_share
from tests.llm.corpus import make_documents_df, random_prose

RANDOM = Random(0)
ROWS = [(i * 1000, random_prose(RANDOM, RANDOM.randint(1, 40))) for i in range(120)]
ROWS += [
    (1, None),
    (2, ""),
    (3, "x" * 30_000),
    (4, random_prose(RANDOM, 2000)),
    (None, "No id."),
    ROWS[5],
]


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [
        *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def packed(spark):
    return checkpoint(pack_documents(make_documents_df(spark, ROWS), run_documents=50))


def test_token_ids_match_tokenizers_library(ids_of):
    rng = Random(0)
    fragments = [
        *"  \n\n\t\r.!a1é",
        "\xa0",
        " ",
        "　",
        "\x85",
        "\x1c",
        "'s",
        "я",
        "語",
        "😀",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
    ]
    texts += [
        "a" + " " * 20_000 + "b",
        "".join(f"{chr(code_point)}'s" for code_point in range(1, 0xD800, 7)),
    ]
    tokenizer = BatchTokenizer(read_tokenizer())
    for batch in (texts[:2], texts[:700], texts[700:]):
        tokens = tokenizer.encode(pa.array(batch, pa.string()), 0)
        assert [
            ids.tolist() for ids in np.split(tokens.ids, tokens.text_ends[:-1])
        ] == list(map(ids_of, batch))


def test_long_texts_without_spaces_are_encoded_in_chunks(ids_of, monkeypatch):
    rng = Random(0)
    alphabets = [
        "aZ09+/",
        "語文字のぁゖァヺ一龥。、，！",
        [*'{}"ab1:,.;\t', "'s", "'", "<|endoftext|>"],
    ]
    texts = ["".join(rng.choices(alphabet, k=150_000)) for alphabet in alphabets]
    monkeypatch.delattr(BatchTokenizer, "_encode_slowly")
    tokens = BatchTokenizer(read_tokenizer()).encode(pa.array(texts), 0)
    assert [
        ids.tolist() for ids in np.split(tokens.ids, tokens.text_ends[:-1])
    ] == list(map(ids_of, texts))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_finds_candidate_splits_at_document_and_sentence_ends_and_within_long_sentences():
    tokens = BatchTokenizer(read_tokenizer()).encode(
        pa.array(["One two. Three\nfour", "a b c d e f g"]), 0
    )
    offsets, costs = find_candidate_splits(
        tokens, 1024, SplitPenalties(3, 9, long_sentence=4)
    )
    assert list(zip(offsets.tolist(), costs.tolist()))[1:] == [
        (3, 3),
        (5, 3),
        (7, 0),
        (11, 9),
        (15, 0),
    ]


def test_optimal_splits_match_brute_force_minimum_cost():
    rng = Random(0)
    for _ in range(150):
        offsets = np.cumsum(
            [0, *(rng.randint(1, 10) for _ in range(rng.randint(1, 9)))]
        ).tolist()
        penalties = {offset: rng.choice([0, 2, 7, 25]) for offset in offsets}
        segmentations = (
            (0, *inner, offsets[-1])
            for size in range(len(offsets))
            for inner in combinations(offsets[1:-1], size)
        )
        costs = {
            splits: sum(
                10 - (stop - start) + penalties[stop]
                for start, stop in pairwise(splits)
            )
            for splits in segmentations
            if max(np.diff(splits)) <= 10
        }
        assert costs[
            tuple(find_optimal_splits(offsets, list(penalties.values()), 10))
        ] == min(costs.values())


def test_sequences_preserve_document_id_order(packed, ids_of):
    sequences = packed.orderBy("sequence_id").collect()
    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    stream = np.frombuffer(b"".join(row.token_ids for row in sequences), TOKEN_DTYPE)
    assert stream.tolist() == [
        token for _, text in sorted_rows for token in ids_of(text)
    ]
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        assert (
            row.n_tokens + row.padding
            == (row.n_tokens if row.n_tokens.bit_count() == 1 else 1024)
            <= 1024
        )
        end_offsets = np.cumsum([piece.length for piece in row.pieces])
        assert [piece.offset for piece in row.pieces] + [row.n_tokens] == [
            0,
            *end_offsets,
        ]
    assert sum(row.padding for row in sequences) < 0.04 * len(stream)


def test_each_piece_matches_its_document_token_slice(packed, ids_of):
    token_ids_by_doc = {doc_id: ids_of(text) for doc_id, text in ROWS}
    for piece in explode_sequence_pieces(packed).collect():
        ids = token_ids_by_doc[piece.doc_id]
        assert piece.doc_tokens == len(ids)
        assert (
            np.frombuffer(piece.token_ids, TOKEN_DTYPE).tolist()
            == ids[piece.start : piece.start + piece.length]
            != []
        )


def test_packing_does_not_depend_on_partitioning(spark, packed):
    repacked_df = pack_documents(
        make_documents_df(spark, ROWS[::-1]).repartition(5), run_documents=50
    )
    assert_same_rows(repacked_df.drop("pieces"), packed.drop("pieces"))


@pytest.mark.parametrize("crowded", [None, 0, 77])
def test_skewed_doc_id_is_spread_across_partitions_and_order_is_preserved(
    spark, ids_of, crowded
):
    rng = Random(1)
    doc_ids = [*range(-100, 100), *[crowded] * 100]
    rows = [(doc_id, random_prose(rng, 6)) for doc_id in doc_ids]
    sequences_df = checkpoint(
        pack_documents(make_documents_df(spark, rows), window=128, run_documents=25)
    )
    assert largest_partition_share(sequences_df) < 0.2
    pieces = (
        explode_sequence_pieces(sequences_df).orderBy("sequence_id", "offset").collect()
    )
    sorted_doc_ids = sorted(
        doc_ids, key=lambda doc_id: -np.inf if doc_id is None else doc_id
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == sorted_doc_ids
    assert sum(piece.length for piece in pieces) == sum(
        len(ids_of(text)) for _, text in rows
    )


def test_empty_input_returns_empty_output(spark):
    assert pack_documents(make_documents_df(spark, [])).isEmpty()
