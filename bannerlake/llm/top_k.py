"""Exact top-k search by inner product, with columnar branch-and-bound (de Vries et al., 2002; Kuffo et al., 2025).

Spark partitions queries and candidates into blocks of bounded size and assigns each pair of blocks to a task.
The task stores its vectors in a columnar layout and accumulates scores one block of dimensions at a time.
The remaining dimensions contribute at most the product of the two residual norms, so a candidate is pruned
early once its upper bound falls below the query's k-th best score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bannerlake.llm.batches import to_padded_matrix, numbers
from bannerlake.llm.columns import is_finite_vector
from bannerlake.workspace import checkpoint_with_metrics

BLOCK_DIMENSIONS = 8
_QUERY_BATCH_SIZE = 128
_MAX_CANDIDATE_BATCH_SIZE = 2048
# Once less than this fraction of pairs remains, scoring them individually is faster than a matrix product.
_SPARSE_THRESHOLD = 1 / 16
# Add this fraction of a vector's squared norm to each residual so that rounding never prunes a true result.
_ROUNDING_TOLERANCE = 1e-9


def quantize(vector: Column, scale: int = 1024) -> Column:
    """Map each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    return F.when(
        is_finite_vector(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )


@dataclass(frozen=True)
class Vertical:
    """Columnar vectors: `values` has one row per dimension, and `unread` holds the residual norm after each block."""

    ids: np.ndarray
    exact: np.ndarray
    values: np.ndarray
    unread: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Vertical":
        """Build from the rows of an integer matrix, sorting by id. The width must be a multiple of the block size."""
        order = np.argsort(ids)
        int_values = np.ascontiguousarray(vectors[order].T)
        values = int_values.astype(np.float64)
        squared_norms = (
            np.square(values).reshape(-1, BLOCK_DIMENSIONS, len(ids)).sum(axis=1)
        )
        suffix_sums = np.cumsum(squared_norms[::-1], axis=0)[::-1]
        squared_residuals = np.vstack([suffix_sums[1:], np.zeros(len(ids))])
        return cls(
            ids[order],
            int_values,
            values,
            np.sqrt(squared_residuals + _ROUNDING_TOLERANCE * suffix_sums[0]),
        )

    def part(self, start: int, count: int) -> "Vertical":
        """Return a slice of up to `count` vectors beginning at `start`."""
        selection = slice(start, start + count)
        return Vertical(
            self.ids[selection],
            self.exact[:, selection],
            self.values[:, selection],
            self.unread[:, selection],
        )

    def block(self, index: int) -> np.ndarray:
        """Return one block of dimensions for all vectors."""
        return self.values[index * BLOCK_DIMENSIONS : (index + 1) * BLOCK_DIMENSIONS]


def prune_candidates(
    queries: Vertical, candidates: Vertical, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of (query, candidate) pairs whose upper bound never falls below the query's threshold."""
    blocks = iter(range(len(queries.unread)))
    scores = np.zeros((len(queries.ids), len(candidates.ids)))
    for block in blocks:
        scores += queries.block(block).T @ candidates.block(block)
        keep_mask = (
            scores + np.outer(queries.unread[block], candidates.unread[block])
            >= thresholds[:, None]
        )
        if np.count_nonzero(keep_mask) < _SPARSE_THRESHOLD * keep_mask.size:
            break
    query_idx, candidate_idx = np.nonzero(keep_mask)
    scores = scores[keep_mask]
    for block in blocks:
        scores += (
            queries.block(block)[:, query_idx]
            * candidates.block(block)[:, candidate_idx]
        ).sum(axis=0)
        keep_mask = (
            scores
            + queries.unread[block, query_idx] * candidates.unread[block, candidate_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[keep_mask]
        candidate_idx = candidate_idx[keep_mask]
        scores = scores[keep_mask]
    return query_idx, candidate_idx


def _compute_exact_scores(
    queries: Vertical,
    query_idx: np.ndarray,
    candidates: Vertical,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    scores = np.zeros(len(query_idx), np.int64)
    approx_scores = np.zeros(len(query_idx))
    for start in range(0, len(queries.exact), BLOCK_DIMENSIONS):
        left = queries.exact[start : start + BLOCK_DIMENSIONS, query_idx]
        right = candidates.exact[start : start + BLOCK_DIMENSIONS, candidate_idx]
        scores += (left * right).sum(axis=0)
        approx_scores += (left * right.astype(np.float64)).sum(axis=0)
    limits = np.iinfo(np.int64)
    overflowed = np.abs(approx_scores - scores) > limits.max
    return np.where(
        overflowed, np.where(approx_scores > 0, limits.max, limits.min), scores
    )


def _find_top_k_matches(queries: Vertical, candidates: Vertical, k: int) -> np.ndarray:
    """Return stacked query ids, candidate ids and scores. Candidate batches start small to tighten bounds early."""
    top_matches = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), -np.inf)
    start = 0
    while start < len(candidates.ids):
        batch = candidates.part(
            start, min(max(start, 2 * k), _MAX_CANDIDATE_BATCH_SIZE)
        )
        start += len(batch.ids)
        query_idx, candidate_idx = prune_candidates(queries, batch, thresholds)
        matches = np.stack(
            [
                query_idx,
                batch.ids[candidate_idx],
                _compute_exact_scores(queries, query_idx, batch, candidate_idx),
            ]
        )
        top_matches = np.hstack(
            [
                top_matches,
                matches[:, queries.ids[query_idx] != batch.ids[candidate_idx]],
            ]
        )
        top_matches = top_matches[
            :, np.lexsort((top_matches[1], ~top_matches[2], top_matches[0]))
        ]
        rank = (
            np.arange(top_matches.shape[1])
            - np.searchsorted(top_matches[0], top_matches[0])
            + 1
        )
        # Later candidates have larger ids and lose ties, so they must exceed the k-th score by at least 1.
        thresholds[top_matches[0, rank == k]] = top_matches[2, rank == k] + 1.0
        top_matches = top_matches[:, rank <= k]
    return np.stack([queries.ids[top_matches[0]], top_matches[1], top_matches[2]])


def _prepare_vectors(vectors: DataFrame) -> tuple[DataFrame, dict]:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<long>")
    )
    valid_vectors = typed_vectors.filter(
        F.col("vec_id").isNotNull() & is_finite_vector(F.col("embedding"))
    )
    deduped_vectors = valid_vectors.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return checkpoint_with_metrics(
        deduped_vectors, rows=F.count("*"), width=F.max(F.size("embedding"))
    )


def _replicate_across_blocks(
    vectors: DataFrame,
    block_col: str,
    num_blocks: int,
    other_block_col: str,
    num_other_blocks: int,
) -> DataFrame:
    """Hash each vector into a block and replicate it for every block on the other side of the cogroup."""
    blocked = vectors.withColumn(block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
    return blocked.withColumn(
        other_block_col, F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    )


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int = 10, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return each query's top `k` candidates by inner product as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer `embedding` (see `quantize`); other columns are ignored.
    Each task holds about `block_bytes` from each input, and nothing is broadcast.

    Self-matches are excluded, and ties go to the smaller id. If there are fewer than `k` candidates, all are
    returned. Rows with a null id, vector or component are dropped, and the result is empty if either input is.
    Rows are deduplicated by id, keeping the lexicographically smallest vector. Shorter vectors are zero-padded.
    Scores that overflow are clamped to the int64 range for both ranking and output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    (queries, query_stats), (candidates, candidate_stats) = _prepare_vectors(
        queries
    ), _prepare_vectors(candidates)
    width = BLOCK_DIMENSIONS * math.ceil(
        max(query_stats["width"] or 1, candidate_stats["width"] or 1) / BLOCK_DIMENSIONS
    )
    num_query_blocks, num_candidate_blocks = (
        1 + stats["rows"] * 8 * width // block_bytes
        for stats in (query_stats, candidate_stats)
    )
    num_candidate_blocks = max(
        num_candidate_blocks,
        queries.sparkSession.sparkContext.defaultParallelism // num_query_blocks,
    )

    def search_block_pair(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if query_rows and candidate_rows:
            query_vectors, candidate_vectors = (
                Vertical.of(
                    numbers(rows["vec_id"]),
                    to_padded_matrix(rows["embedding"], width, np.int64),
                )
                for rows in (query_rows, candidate_rows)
            )
            for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
                results.append(
                    _find_top_k_matches(
                        query_vectors.part(start, _QUERY_BATCH_SIZE),
                        candidate_vectors,
                        k,
                    )
                )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    group_keys = ("query_block", "candidate_block")
    grouped_queries = _replicate_across_blocks(
        queries,
        "query_block",
        num_query_blocks,
        "candidate_block",
        num_candidate_blocks,
    ).groupBy(*group_keys)
    grouped_candidates = _replicate_across_blocks(
        candidates,
        "candidate_block",
        num_candidate_blocks,
        "query_block",
        num_query_blocks,
    ).groupBy(*group_keys)
    matches = grouped_queries.cogroup(grouped_candidates).applyInArrow(
        search_block_pair, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
