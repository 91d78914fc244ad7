"""Tests SimHash fingerprints against a reference implementation and bit-sliced search against brute force."""

import re
import tracemalloc
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from bannerlake.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    build_key_masks,
    group_by_simhash,
    find_pairs_within_radius,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_documents_df, random_prose, random_sentence
from tests.llm.test_links import components


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


RANDOM = Random(0)
ORIGINALS = [random_prose(RANDOM, 30) for _ in range(20)]
TEXTS = [
    *ORIGINALS,
    *(f"{ORIGINALS[i % 5 // 4]} {random_sentence(RANDOM, 3)}" for i in range(150)),
]
TEXTS += [ORIGINALS[2]] * 80 + [
    None,
    "",
    " \n",
    "One",
    "one",
    "É two",
    "é two",
    "a\xa0b c\x0bd",
]
ROWS = [*enumerate(TEXTS), (7, TEXTS[7]), (None, TEXTS[8])]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    fingerprints = list(map(plain_fingerprint, TEXTS))
    duplicate_pairs = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert {
        hamming_distance(fingerprints[a], fingerprints[b]) for a, b in duplicate_pairs
    } == {0, 1, 2}
    roots = components(range(len(fingerprints)), duplicate_pairs)
    return [
        (doc_id, fingerprints[doc_id], roots[doc_id])
        for doc_id, _ in ROWS
        if doc_id is not None
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 6, 40])
def test_bit_sliced_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    bit_flips = np.bitwise_xor.reduce(
        rng.integers(0, 2, (4, 300)) << rng.integers(0, 64, (4, 300))
    )
    fingerprints = rng.choice(rng.integers(-(2**63), 2**63, 5), 300) ^ bit_flips
    starts, stops = rng.integers(0, 301, (2, 300))
    values = fingerprints.tolist()
    expected_pairs = [
        [a, b]
        for a in range(300)
        for b in range(starts[a], stops[a])
        if hamming_distance(values[a], values[b]) <= radius
    ]
    assert (
        find_pairs_within_radius(fingerprints, starts, stops, radius).T.tolist()
        == expected_pairs
    )


def test_fingerprint_does_not_truncate_long_text():
    text = "tick tock " * 33_000 + "and then more " * 30_000
    assert (
        compute_fingerprint(text.encode(), 3)
        == plain_fingerprint(text)
        != compute_fingerprint(text[:330_000].encode(), 3)
    )


@pytest.mark.parametrize("words", range(6))
def test_shingles_span_long_words_and_whitespace_runs(words):
    for filler in ("X" * 70_000 + " ", " " * 140_000, "x" * 65_534 + "\n"):
        text = "".join(f"{i}{filler}" for i in range(words))
        assert compute_fingerprint(text.encode(), 3) == plain_fingerprint(text)


def test_fingerprint_peak_memory_is_below_input_size():
    text = b"several ordinary words again " * 150_000
    tracemalloc.start()
    try:
        compute_fingerprint(text, 3)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < len(text)


@pytest.mark.parametrize("key_parts", [1, 2, 3])
@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_within_radius_share_at_least_one_bucket_key(radius, key_parts):
    masks = build_key_masks(radius, key_parts)
    for bit_flips in map(sum, combinations([1 << bit for bit in range(64)], radius)):
        assert not all(bit_flips & mask for mask in masks)


def test_unrelated_fingerprints_have_low_bucket_collision_rate():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 1_000_000)
    for mask in build_key_masks(2, 2):
        assert np.count_nonzero(np.diff(np.sort(fingerprints & mask)) == 0) < 400


@pytest.mark.parametrize("key_parts", [1, 2])
def test_grouping_handles_skewed_bucket_and_edge_cases(
    spark_without_broadcasts, expected, key_parts
):
    docs = make_documents_df(spark_without_broadcasts, ROWS)
    assert_same_rows(group_by_simhash(docs, key_parts=key_parts, tile_rows=8), expected)


def test_keeps_one_document_per_group_and_preserves_columns(spark, expected):
    docs = make_documents_df(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {(root, TEXTS[root]) for *_, root in expected},
    )


def test_empty_input_returns_empty_output(spark):
    assert group_by_simhash(make_documents_df(spark, [])).isEmpty()
