"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.operators.joins import LookupTable
from bannerlake.workspace import new_folder, save

# Callers often link nodes to their group's minimum id. These star graphs contract in one pass if that node is the leader.
_PASSES_IN_NODE_ORDER = 2


def _relabel(df: DataFrame, column: str, leaders: LookupTable) -> DataFrame:
    """Replace each node in `column` with its leader, if it has one."""
    joined = leaders.attach(df.withColumnRenamed(column, "node"), "left")
    return joined.withColumn(column, F.coalesce("leader", "node")).select(*df.columns)


def _select_leaders(edges: DataFrame, seed: int) -> LookupTable:
    """Map each node to the minimum of itself and its neighbours, ordered by id in early passes and by hash afterwards."""
    endpoints = edges.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    ranks = {
        side: (
            F.lit(0) if seed < _PASSES_IN_NODE_ORDER else F.xxhash64(F.lit(seed), side)
        )
        for side in ("a", "b")
    }
    candidates = [
        F.struct(rank.alias("rank"), F.col(side).alias("id"))
        for side, rank in ranks.items()
    ]
    return LookupTable(
        endpoints.groupBy("node").agg(
            F.min(F.least(*candidates))["id"].alias("leader")
        ),
        "node",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `member` of the graph with edges (`a`, `b`) with an arbitrary representative of its `component`.

    Each pass merges nodes into a neighbour and shrinks the graph by a roughly constant factor, so a chain
    of n nodes takes about log n passes. High-degree nodes add no extra cost: leader selection is an
    aggregation and relabelling is a lookup join. Nodes that have only self-loops are excluded.
    """
    folder = new_folder(edges.sparkSession, "components")
    leader_maps: list[LookupTable] = []
    while True:
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        # A checkpoint would retain Spark's size estimate, whose digit count multiplies every pass until planning stalls.
        edges = save(
            canonical_edges.filter(F.col("a") != F.col("b")).distinct(),
            f"{folder}/{len(leader_maps)}",
        )
        if leader_maps and edges.isEmpty():
            break
        leader_maps.append(_select_leaders(edges, seed=len(leader_maps)))
        edges = _relabel(_relabel(edges, "a", leader_maps[-1]), "b", leader_maps[-1])
    # Compose the mappings in reverse, from the last and smallest, so each pass's nodes are processed only once.
    labels = leader_maps.pop()
    for leaders in reversed(leader_maps):
        composed = _relabel(
            leaders.table.toDF("member", "component"), "component", labels
        )
        labels = LookupTable(composed.toDF("node", "leader"), "node")
    return labels.table.toDF("member", "component")
