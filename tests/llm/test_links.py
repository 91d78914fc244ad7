"""Tests that bounded-size tiles cover each candidate pair in a bucket once and that roots preserve connectivity."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np

from bannerlake.llm.links import find_local_roots, assign_tiles
from bannerlake.workspace import create_local_df
from tests.comparing import collect_rows


def components(nodes, edges) -> dict:
    """Map each node to the minimum node in its connected component by propagating labels until convergence."""
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def test_tiles_cover_each_candidate_pair_once_with_bounded_size(spark):
    entries = [
        (node, 0 if node < 300 else node % 7 + 1, node % 3 > 0) for node in range(350)
    ]
    entries_df = create_local_df(
        spark, entries, "node long, bucket long, resident boolean"
    )
    rows_by_tile = defaultdict(list)
    for node, *tile, is_indexed, is_probe in collect_rows(
        assign_tiles(entries_df, side_rows=25)
    ):
        rows_by_tile[tuple(tile)].append((node, is_indexed, is_probe))
    tile_pairs = (
        pair for rows in rows_by_tile.values() for pair in product(rows, rows)
    )
    pair_counts = Counter(
        (probe, candidate)
        for (probe, _, is_probe), (candidate, is_indexed, _) in tile_pairs
        if is_probe and is_indexed
    )
    bucket_pairs = ((a, b) for a, b in product(entries, entries) if a[1] == b[1])
    assert pair_counts == Counter(
        (probe, candidate)
        for (probe, *_), (candidate, _, is_indexed) in bucket_pairs
        if is_indexed
    )
    assert max(map(len, rows_by_tile.values())) < 4 * 25


def test_root_is_minimum_node_of_connected_component():
    left, right = np.random.default_rng(0).integers(0, 200, (2, 150))
    assert find_local_roots(200, left, right).tolist() == list(
        components(range(200), list(zip(left, right))).values()
    )
