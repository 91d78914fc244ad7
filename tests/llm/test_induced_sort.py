"""Tests that induced sorting matches a naive suffix sort, both in memory and when spilling to disk."""

import os
import tracemalloc
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from bannerlake.llm.induced_sort import sort_suffixes
from bannerlake.llm.spill import UNKNOWN, SpillConfig, SuffixQueue


def fibonacci_word(length: int) -> list[int]:
    """Return a prefix of the Fibonacci word, the worst case for recursion depth."""
    previous, current = [1], [1, 2]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def edge_case_texts() -> list[list[int]]:
    rng = Random(0)
    random_texts = [
        [rng.randint(1, alphabet_size) for _ in range(rng.randrange(90))]
        for alphabet_size in (2, 3, 9) * 12
    ]
    periodic = [
        text[:period] * 11 + text[:4]
        for text, period in zip(random_texts, range(1, 13))
    ]
    runs = [
        [symbol for symbol in text[:14] for _ in range(rng.choice([1, 2, 9, 70]))]
        for text in random_texts[:12]
    ]
    return [
        [],
        [1],
        [4] * 200,
        [*range(1, 10)],
        [*range(9, 0, -1)],
        fibonacci_word(400),
        *random_texts,
        *periodic,
        *runs,
    ]


@pytest.mark.parametrize(
    "spill",
    [SpillConfig(), SpillConfig(array_bytes=16, chunk=5)],
    ids=["in memory", "on disk"],
)
@pytest.mark.parametrize("longest", [3, 400])
def test_suffix_and_lcp_arrays_match_naive_sort(spill, longest):
    for symbols in edge_case_texts():
        text = [*symbols, 0]
        expected_suffixes = sorted(range(len(text)), key=lambda start: text[start:])
        expected_lcp = [
            min(len(os.path.commonprefix([text[a:], text[b:]])), longest)
            for a, b in pairwise(expected_suffixes)
        ]
        suffixes, lcp = sort_suffixes(np.array(text, np.uint16), 10, longest, spill)
        assert (suffixes.tolist(), lcp.tolist()) == (
            expected_suffixes,
            [0, *expected_lcp],
        )


def test_sort_peak_memory_is_below_input_size():
    text = np.append(np.random.default_rng(0).integers(1, 5, 400_000), 0).astype(
        np.uint16
    )
    tracemalloc.start()
    try:
        suffixes, _ = sort_suffixes(
            text, 5, 50, SpillConfig(array_bytes=4096, chunk=2048)
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    data = text.astype(np.uint8).tobytes()
    assert peak < text.nbytes
    assert all(
        data[a : a + 40] < data[b : b + 40] for a, b in pairwise(suffixes.tolist())
    )


def test_queue_pops_by_priority_then_insertion_order_and_stops_at_missing_entry():
    queue = SuffixQueue(np.array([2, 0, 2]), np.int32, SpillConfig(array_bytes=1))
    queue.push(np.array([0, 2, 2]), np.array([10, 30, 31]), np.array([5, 5, 6]))
    assert [part.tolist() for part in queue.pop()] == [[10], [UNKNOWN]]
    with pytest.raises(IndexError):
        queue.pop()
    queue.push(np.array([0]), np.array([11]), np.array([7]))
    assert [part.tolist() for part in queue.pop()] == [[11, 30, 31], [7, UNKNOWN, 6]]
