"""Find near-duplicate embeddings with multi-probe E8 lattice LSH, verified by cosine similarity.

Identical vectors are first deduplicated into one node. In every hash table, each node probes its home cell
and some neighbouring cells, and is compared with the nodes indexed there. A link is counted only in the first
table where the pair collides, so tasks emit link counts and a spanning forest rather than the pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.llm.batches import (
    Batches,
    get_group_offsets,
    to_padded_matrix,
    numbers,
    rebatch_by_group,
)
from bannerlake.llm.columns import is_finite_vector
from bannerlake.llm.lattice import (
    E8_ROOTS,
    LatticeIndex,
    is_candidate_pair,
    probes_home_cell,
)
from bannerlake.llm.links import (
    TILE_KEY,
    find_local_roots,
    partition_by_tile,
    assign_tiles,
)
from bannerlake.llm.working import ScratchTables
from bannerlake.operators.components import connected_components
from bannerlake.operators.joins import salted_join

_BATCH_ROWS = 2048


def _scale_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling preserves cosines and keeps squares in range."""
    vectors = to_padded_matrix(column, width, np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt(np.square(vectors).sum(axis=1))


def _add_probe_cells(index: LatticeIndex, width: int, batches: Batches) -> Batches:
    """Append a `cells` column with each node's probe cells, ordered by hash table."""
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            nodes = batch[start : start + _BATCH_ROWS]
            vectors, norms = _scale_vectors(nodes["vector"], width)
            cells = np.hstack(
                [
                    index.cells(vectors / norms[:, None], table)
                    for table in range(index.tables)
                ]
            )
            offsets = np.arange(len(nodes) + 1) * cells.shape[1]
            yield nodes.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )


def _find_similar_pairs(
    batch: pa.RecordBatch, vectors: np.ndarray, norms: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the row indices of (query, indexed) pairs that share a tile and meet the similarity threshold."""
    node_ids = numbers(batch["node"])
    is_query = numbers(batch["visits"])
    offsets = get_group_offsets(batch, TILE_KEY)
    indexed_counts = np.add.reduceat(
        numbers(batch["hosts"]), offsets[:-1], dtype=np.int64
    )
    pairs = [np.empty((2, 0), np.int32)]
    for tile in np.flatnonzero((indexed_counts > 0) & (np.diff(offsets) > 1)):
        start = offsets[tile]
        tile_slice = slice(start, offsets[tile + 1])
        indexed_slice = slice(start, start + indexed_counts[tile])
        similarities = (
            vectors[tile_slice]
            @ vectors[indexed_slice].T
            / (norms[tile_slice, None] * norms[indexed_slice])
        )
        pairs.append(
            np.add(np.nonzero(similarities >= threshold), start, dtype=np.int32)
        )
    query, indexed = matches = np.hstack(pairs)
    return matches[:, is_query[query] & (node_ids[query] != node_ids[indexed])]


def _deduplicate_pairs(
    index: LatticeIndex,
    batch: pa.RecordBatch,
    unit_vectors: np.ndarray,
    pairs: np.ndarray,
) -> np.ndarray:
    """Drop pairs that collide in an earlier table. For mutual probes, keep the one from the smaller node id."""
    node_ids = numbers(batch["node"])
    table_ids = numbers(batch["table"])
    cells = np.zeros((len(batch), index.probes), np.int64)
    unique_pairs = [pairs[:, :0]]
    for table in range(index.tables):
        if not pairs.size:
            break
        active_rows = np.flatnonzero(np.bincount(pairs.ravel()))
        cells[active_rows] = index.cells(unit_vectors[active_rows], table)
        in_table = table_ids[pairs[0]] == table
        query, indexed = current = pairs[:, in_table]
        unique_pairs.append(
            current[
                :,
                (node_ids[query] < node_ids[indexed])
                | ~probes_home_cell(cells[indexed], cells[query]),
            ]
        )
        query, indexed = remaining = pairs[:, ~in_table]
        pairs = remaining[:, ~is_candidate_pair(cells[query], cells[indexed])]
    return np.hstack(unique_pairs)


def _verify_candidates(
    index: LatticeIndex, width: int, threshold: float, batches: Batches
) -> Batches:
    """For each batch of tiles, yield every linked node's count of matching vectors and local component `root`."""
    for batch in rebatch_by_group(batches, TILE_KEY, _BATCH_ROWS):
        vectors, norms = _scale_vectors(batch["vector"], width)
        pairs = _deduplicate_pairs(
            index,
            batch,
            vectors / norms[:, None],
            _find_similar_pairs(batch, vectors, norms, threshold),
        )
        node_ids, local_ids = np.unique(numbers(batch["node"]), return_inverse=True)
        link_counts = np.zeros(len(node_ids), np.int64)
        np.add.at(
            link_counts,
            local_ids[pairs].ravel(),
            numbers(batch["copies"])[pairs[::-1]].ravel(),
        )
        roots = node_ids[find_local_roots(len(node_ids), *local_ids[pairs])]
        yield pa.record_batch(
            {"node": node_ids, "links": link_counts, "root": roots}
        ).filter(pa.array(link_counts > 0))


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    recall: float = 0.99,
    probes: int = 4,
    cell_size: int = 128,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster `embeddings` (`vec_id`, `embedding`) by linking pairs with cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links` (the number of other rows linked directly), `component_id` (the minimum id in
    the connected component) and `kept` (whether `vec_id` equals `component_id`). If `within` is set, only rows
    with the same non-null value in that column are compared. Similarity is computed in double precision, and
    pairs below the threshold are never linked. A pair exactly at the threshold is found with probability
    `recall`, closer pairs with higher probability, and identical vectors always. Cells shrink as the input
    grows, to hold about `cell_size` vectors each. Skewed buckets of near-duplicates are split into tiles of
    `tile_rows` by `tile_rows` and distributed across the cluster.

    Vectors that are null, empty, all zeros or have a null or non-finite component are never linked, nor are
    vectors of different dimensions. Duplicate rows count as exact copies. Distinct vectors sharing an id
    are searched independently, and rows with a null id are dropped. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= probes <= len(E8_ROOTS)):
        raise ValueError(
            "threshold and recall must lie between 0 and 1, and probes between 1 and 240"
        )
    scratch = ScratchTables(embeddings.sparkSession, "embeddings")
    scope = F.col(within) if within else F.lit(0)
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        scope.alias("scope"),
    )
    is_valid = (
        F.col("scope").isNotNull()
        & is_finite_vector(F.col("vector"))
        & F.exists("vector", lambda x: x != 0)
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "scope", "vector").alias(half)
            for half in ("high", "low")
        )
    )
    vectors_df = vectors_df.filter(F.col("vec_id").isNotNull()).withColumn(
        "digest", F.when(is_valid, digest)
    )

    deduped_df = (
        vectors_df.filter(is_valid)
        .groupBy("digest")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    )
    # Distinct vectors can share a minimum id, so assign a surrogate key and materialize it to keep it stable.
    deduped_df = scratch.store(
        "merged", deduped_df.withColumn("node", F.monotonically_increasing_id())
    )
    join_keys = ["first_id", "digest"]
    nodes_df = deduped_df.join(
        vectors_df.withColumnRenamed("vec_id", "first_id").dropDuplicates(join_keys),
        join_keys,
    )
    nodes_df = scratch.store(
        "nodes",
        nodes_df.withColumn("scope", F.xxhash64("scope", F.size("vector"))).drop(
            *join_keys
        ),
    )

    scope_stats_df = nodes_df.groupBy("scope").agg(
        F.count("*").alias("size"), F.max(F.size("vector")).alias("width")
    )
    max_scope_size, width = (
        value or 1
        for value in scope_stats_df.agg(F.max("size"), F.max("width")).first()
    )
    index = LatticeIndex.tuned(
        max_scope_size, cell_size, threshold, recall, probes, seed
    )
    probes_df = nodes_df.mapInArrow(
        partial(_add_probe_cells, index, width),
        nodes_df.schema.toDDL() + ", cells array<long>",
    )
    entries_df = probes_df.select(
        "*", F.posexplode("cells").alias("turn", "cell")
    ).select(
        "node",
        "copies",
        "vector",
        F.floor(F.col("turn") / probes).alias("table"),
        F.xxhash64("scope", "cell").alias("bucket"),
        (F.col("turn") % probes == 0).alias("resident"),
    )
    verify = partial(_verify_candidates, index, width, threshold)
    matches_df = partition_by_tile(assign_tiles(entries_df, tile_rows)).mapInArrow(
        verify, "node long, links long, root long"
    )
    matches_df = scratch.store("found", matches_df)

    link_counts_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
    members_df = connected_components(
        matches_df.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    members_df = members_df.withColumnRenamed("member", "node")
    min_ids_df = (
        members_df.join(deduped_df, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest"))
    )
    components_df = salted_join(members_df, min_ids_df, ["component"]).select(
        "node", "smallest"
    )
    digest_lookup_df = deduped_df.join(link_counts_df, "node", "left").join(
        components_df, "node", "left"
    )
    component_id = F.coalesce("smallest", "first_id", "vec_id")
    return salted_join(
        vectors_df.select("vec_id", "digest"), digest_lookup_df, ["digest"], "left"
    ).select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
