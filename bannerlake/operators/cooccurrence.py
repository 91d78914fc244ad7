"""Compute pairwise set intersection sizes without exploding each member into its pairs of sets."""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.workspace import checkpoint_with_metrics

ROWS_PER_BLOCK = 2_000_000
_SETS_PER_BATCH = 100

Batches = Iterator[pyarrow.RecordBatch]


def _make_block_multiplier() -> Callable[[Batches], Batches]:
    """Build the `mapInArrow` function that computes M^T M for one block of the membership matrix.

    Nested functions are serialised by value, so executors do not need to import this package.
    """

    def iter_product_rows(
        rows: numpy.ndarray, columns: numpy.ndarray
    ) -> Iterator[numpy.ndarray]:
        """Yield each row of the product's upper triangle by counting the entries to the right of one column's entries."""
        row_major_order = numpy.lexsort((columns, rows))
        rows = rows[row_major_order]
        columns = columns[row_major_order]
        row_ends = numpy.cumsum(numpy.bincount(rows))[rows]
        column_ends = numpy.cumsum(numpy.bincount(columns))
        for column, entries in enumerate(
            numpy.split(numpy.argsort(columns, kind="stable"), column_ends[:-1])
        ):
            lengths = row_ends[entries] - entries - 1
            offsets = numpy.repeat(row_ends[entries] - numpy.cumsum(lengths), lengths)
            other_columns, counts = numpy.unique(
                columns[offsets + numpy.arange(len(offsets))], return_counts=True
            )
            yield numpy.stack(
                [numpy.full(len(other_columns), column), other_columns, counts]
            )

    def multiply_block(batches: Batches) -> Batches:
        if not (batch_list := list(batches)):
            return
        block = pyarrow.Table.from_batches(batch_list)
        members, sets = (
            block[name].combine_chunks().dictionary_encode()
            for name in ("member", "set_id")
        )
        product_rows = iter_product_rows(
            members.indices.to_numpy(), sets.indices.to_numpy()
        )
        while chunk := list(islice(product_rows, _SETS_PER_BATCH)):
            left_indices, right_indices, counts = numpy.hstack(chunk)
            set_ids = {
                "one": sets.dictionary.take(left_indices),
                "other": sets.dictionary.take(right_indices),
            }
            yield pyarrow.record_batch(set_ids | {"shared": counts})

    return multiply_block


class MembershipMatrix:
    """A sparse binary matrix M with a row per member and a column per set, given as distinct (`set_id`, `member`) rows.

    The intersection sizes of all pairs are the entries of M^T M. Members are hash-partitioned into
    blocks of bounded size, each task computes one block's product, and Spark sums the results. A member
    of a thousand sets costs local arithmetic in one task instead of half a million shuffled rows.
    """

    def __init__(self, rows: DataFrame, rows_per_block: int = ROWS_PER_BLOCK):
        self.rows, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        self._blocks = max(math.ceil(metrics["rows"] / rows_per_block), parallelism)

    def sizes(self) -> DataFrame:
        """Count the `members` of each `set_id`."""
        return self.rows.groupBy("set_id").agg(F.count("*").alias("members"))

    def shared(self) -> DataFrame:
        """Count the `shared` members of each overlapping pair of sets, with `set_a` < `set_b`."""
        return (
            self.rows.repartition(self._blocks, "member")
            .mapInArrow(
                _make_block_multiplier(), "one string, other string, shared long"
            )
            .groupBy(
                F.least("one", "other").alias("set_a"),
                F.greatest("one", "other").alias("set_b"),
            )
            .agg(F.sum("shared").alias("shared"))
        )


def join_set_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join `attributes` (one row per `set_id`) to both sides of each pair, suffixing its columns with `_a` and `_b`."""
    for side in ("a", "b"):
        suffixed_cols = [
            f"set_{side}" if name == "set_id" else f"{name}_{side}"
            for name in attributes.columns
        ]
        pairs = pairs.join(attributes.toDF(*suffixed_cols), f"set_{side}")
    return pairs
