"""Tests that lattice LSH finds the same duplicate pairs as a brute-force search and counts each pair once."""

import math
from collections import Counter

import numpy as np
import pytest

from bannerlake.llm.embedding_dedup import find_embedding_duplicates
from bannerlake.llm.lattice import E8_ROOTS, LatticeIndex, is_candidate_pair, nearest_e8
from bannerlake.workspace import create_local_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_links import components


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt(np.square(vectors).sum(axis=1, keepdims=True))


def vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>, label int")
    )


def brute_force(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    roots = components(range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist())
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_e8_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (2000, 8))
    nearest = nearest_e8(points)
    assert (
        len(np.unique(E8_ROOTS, axis=0)) == 240
        and (np.square(E8_ROOTS).sum(axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        nearest % 1 == nearest[:, :1] % 1
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1


@pytest.mark.parametrize("size", [1000, 1_000_000])
def test_index_maintains_recall_at_threshold_and_prunes_unrelated_pairs(size):
    rng = np.random.default_rng(0)
    index = LatticeIndex.tuned(
        size, cell_size=128, threshold=0.93, recall=0.99, probes=4, seed=0
    )
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))

    def candidate_rate(cosine: float) -> float:
        others = vectors_at_cosine(rng, vectors, cosine)
        collisions = [
            is_candidate_pair(index.cells(vectors, table), index.cells(others, table))
            for table in range(index.tables)
        ]
        return np.any(collisions, axis=0).mean()

    assert candidate_rate(0.93) >= 0.975
    assert candidate_rate(0.0) < (0.35 if size == 1000 else 0.05)


def test_handles_dense_cluster_exact_duplicates_transitive_matches_and_edge_cases(
    spark,
):
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.normal(size=(150, 32)))
    chain = [originals[1:2]]
    for _ in range(25):
        chain.append(vectors_at_cosine(rng, chain[-1], 0.96))
    cluster = vectors_at_cosine(rng, np.repeat(originals[:1], 110, axis=0), 0.995)
    vectors = np.vstack(
        [
            originals,
            cluster,
            *chain,
            originals[:6],
            originals[:6],
            1e-30 * originals[6:9],
        ]
    )
    labels = np.where(np.arange(len(vectors)) % 50 == 49, 2, 1)
    rows = [
        (vec_id, vector, label)
        for vec_id, (vector, label) in enumerate(zip(vectors.tolist(), labels.tolist()))
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
    ] * 2
    singletons = [
        *((vector, 1) for vector in invalid_vectors),
        (rows[0][1], None),
        (rows[0][1], None),
        (rows[0][1] + [0.0], 1),
    ]
    rows += (
        [(-i, *row) for i, row in enumerate(singletons, 1)]
        + [(None, *rows[0][1:])]
        + [(900, [1.0], 1)] * 2
    )

    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, rows), within="label", recall=0.9999, tile_rows=32
    )
    expected_singletons = [(-i, 0, -i, True) for i in range(1, len(singletons) + 1)]
    assert_same_rows(
        result_df,
        brute_force(vectors, labels) + expected_singletons + [(900, 1, 900, True)] * 2,
    )


def test_matches_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(1)
    originals = normalize_vectors(rng.normal(size=(600, 64)))
    vectors = np.vstack(
        [
            originals,
            vectors_at_cosine(rng, originals[:400], 0.930001),
            vectors_at_cosine(rng, originals[400:], 0.929999),
        ]
    )
    rows = [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())]
    result_df = find_embedding_duplicates(make_embeddings_df(spark, rows))
    match_counts = Counter(
        (vec_id % 600 < 400, count) for vec_id, count, *_ in collect_rows(result_df)
    )
    assert (
        match_counts[False, 0] == 400
        and match_counts[True, 1] >= 0.97 * 800
        and match_counts[True, 0] + match_counts[True, 1] == 800
    )


def test_searches_all_vectors_with_duplicate_id(spark):
    x_axis = [1.0, 0.0]
    y_axis = [0.0, 1.0]
    near_x_axis = [1.0, 0.001]
    near_y_axis = [0.001, 1.0]
    rows = [
        (1, x_axis),
        (2, x_axis),
        (1, y_axis),
        (3, y_axis),
        (4, y_axis),
        (5, near_x_axis),
        (0, near_y_axis),
    ]
    result_df = find_embedding_duplicates(
        make_embeddings_df(spark, [(*row, None) for row in rows])
    )
    first_group = [(vec_id, 2, 1, vec_id == 1) for vec_id in (1, 2, 5)]
    assert_same_rows(
        result_df,
        first_group + [(vec_id, 3, 0, vec_id == 0) for vec_id in (0, 1, 3, 4)],
    )


def test_empty_input_returns_empty_output(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).isEmpty()
