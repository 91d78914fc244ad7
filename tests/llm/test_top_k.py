"""Tests that branch-and-bound top-k search matches brute-force search exactly."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bannerlake.llm.top_k import Vertical, quantize, prune_candidates, top_k_search
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<long>")
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_multi_block_search_handles_ties_and_invalid_rows(spark):
    rng = Random(0)
    shared_vector = [rng.randint(-900, 900) for _ in range(21)]
    rows = [
        (
            vec_id,
            (
                shared_vector
                if vec_id % 3 == 0
                else [rng.randint(-900, 900) for _ in range(21)]
            ),
        )
        for vec_id in range(900)
    ]
    rows += [(-1, []), (-2, [5000, -7]), (-3, [0] * 21), (-4, [2**31 + 1] * 21)]
    ignored_rows = [
        (None, shared_vector),
        (2000, None),
        (2001, [1, None]),
        rows[1],
        rows[1],
    ]
    queries = rows[:40] + rows[-4:]
    result_df = top_k_search(
        make_vectors_df(spark, queries + ignored_rows),
        make_vectors_df(spark, rows + ignored_rows),
        k=7,
        block_bytes=6000,
    )
    assert_same_rows(result_df, brute_force(queries, rows, 7))


def test_returns_all_candidates_when_fewer_than_k_and_clamps_scores_to_int64(spark):
    rows = [(1, [2**40]), (2, [2**40]), (3, [-(2**40)]), (4, [2**20 + 1])]
    result_df = top_k_search(
        make_vectors_df(spark, rows[:1]), make_vectors_df(spark, rows)
    )
    assert sorted(collect_rows(result_df)) == [
        (1, 1, 2, 2**63 - 1),
        (1, 2, 4, 2**60 + 2**40),
        (1, 3, 3, -(2**63)),
    ]


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_empty_queries_or_candidates_return_no_rows(spark, queries, candidates):
    assert top_k_search(
        make_vectors_df(spark, queries), make_vectors_df(spark, candidates)
    ).isEmpty()


def test_prunes_low_scoring_candidates_before_reading_all_dimensions():
    vectors = (
        np.random.default_rng(0).integers(-1000, 1000, (500, 64)) >> np.arange(64) // 8
    )
    candidates = Vertical.of(np.arange(500), vectors)
    scores = vectors @ vectors[0]
    threshold = np.sort(scores)[-5]
    # Inflate the last dimensions without updating the stored norms, so any of these candidates would rank first if not pruned.
    candidates.values[-8:, scores < 0] = 1e9 * np.sign(vectors[0, -8:, None])
    _, remaining_indices = prune_candidates(
        Vertical.of(np.arange(1), vectors[:1]), candidates, np.array([threshold])
    )
    assert remaining_indices.tolist() == np.flatnonzero(scores >= threshold).tolist()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.0001, 0.0009],),
        ([math.nan],),
        ([-math.inf],),
        ([None],),
        (None,),
        ([],),
    ]
    quantized_df = create_local_df(spark, rows, "vector array<float>").select(
        quantize(F.col("vector"))
    )
    assert collect_rows(quantized_df) == [
        ([512, -1, 0],),
        (None,),
        (None,),
        (None,),
        (None,),
        ([],),
    ]
