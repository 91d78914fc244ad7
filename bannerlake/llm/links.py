"""Shared near-duplicate detection helpers: bounded tiles for pairwise comparison, and connected components."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.llm.columns import required_partitions
from bannerlake.operators.components import connected_components
from bannerlake.operators.joins import LookupTable, salted_join

TILE_KEY = ("bucket", "host_part", "visitor_part")


def assign_tiles(entries: DataFrame, side_rows: int) -> DataFrame:
    """Split the comparison of each `bucket`'s entries against its `resident` entries into tiles of bounded size.

    A bucket with up to `side_rows` entries is a single tile. In a larger bucket, the `resident` entries (build side)
    and all entries (probe side) are each hash-partitioned by `node`, with one tile per pair of partitions. Adds the
    `TILE_KEY` columns and the flags `hosts` (build) and `visits` (probe). Each build-probe pair occurs exactly once.
    """
    partition_counts = entries.groupBy("bucket").agg(
        required_partitions(F.count_if("resident"), side_rows).alias("host_parts"),
        required_partitions(F.count("*"), side_rows).alias("visitor_parts"),
    )
    with_counts = LookupTable(
        partition_counts.filter(F.col("visitor_parts") > 1), "bucket"
    ).attach(entries, "left")
    num_build_parts, num_probe_parts = (
        F.coalesce(name, F.lit(1)) for name in ("host_parts", "visitor_parts")
    )
    row_build_part, row_probe_part = (
        F.pmod(F.hash("node"), n) for n in (num_build_parts, num_probe_parts)
    )

    def make_tile(build_part: Column, probe_part: Column) -> Column:
        return F.struct(build_part.alias("host_part"), probe_part.alias("visitor_part"))

    build_tiles = F.transform(
        F.sequence(F.lit(0), num_probe_parts - 1),
        lambda part: make_tile(row_build_part, part),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), num_build_parts - 1),
        lambda part: make_tile(part, row_probe_part),
    )
    build_only_tiles = F.filter(
        build_tiles,
        lambda tile: F.col("resident") & (tile["visitor_part"] != row_probe_part),
    )
    return with_counts.select(
        "*", F.inline(F.concat(probe_tiles, build_only_tiles))
    ).select(
        *(name for name in entries.columns if name not in ("bucket", "resident")),
        *TILE_KEY,
        (F.col("resident") & (F.col("host_part") == row_build_part)).alias("hosts"),
        (F.col("visitor_part") == row_probe_part).alias("visits"),
    )


def partition_by_tile(tiled: DataFrame) -> DataFrame:
    """Repartition and sort by tile, with build-side (`hosts`) rows first in each tile."""
    return tiled.repartition(*TILE_KEY).sortWithinPartitions(
        *TILE_KEY, F.desc("hosts"), "node"
    )


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, given edges between `left` and `right`.

    This lets a task emit one edge per node, to its root, instead of every pair it found.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another with the `smallest` node in its connected component."""
    members = connected_components(edges)
    min_nodes = members.groupBy("component").agg(F.min("member").alias("smallest"))
    return salted_join(members, min_nodes, ["component"]).select(
        F.col("member").alias("node"), "smallest"
    )
