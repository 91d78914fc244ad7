"""Deterministic deduplication: keep one whole row per key, regardless of input order or partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bannerlake.operators.joins import sifted


@dataclass(frozen=True)
class Preference:
    """A total order on rows: the integer column `highest` descending, then the `least` columns ascending, nulls last.

    The order is encoded as a struct whose minimum is the preferred row. This makes deduplication an
    aggregate with map-side partial aggregation, so a key with billions of duplicates shuffles one row
    per task, and previously deduplicated rows can be merged with new rows in any order.
    """

    least: tuple[str, ...]
    highest: str | None = None

    @classmethod
    def among(
        cls, rows: DataFrame, key: Sequence[str], priority_col: str | None = None
    ) -> "Preference":
        """Build an ordering that breaks ties on all remaining columns of `rows`, from left to right."""
        return cls(
            tuple(name for name in rows.columns if name not in (*key, priority_col)),
            priority_col,
        )

    def pack(self) -> Column:
        """Encode the row as a struct that sorts preferred rows first."""
        # Bitwise NOT reverses integer order without overflowing on the minimum value.
        values = {self.highest: F.bitwise_not(self.highest)} if self.highest else {}
        values |= {name: F.col(name) for name in self.least}
        field_pairs = [
            (value.isNull().alias(f"{name}_missing"), value.alias(name))
            for name, value in values.items()
        ]
        return F.struct(*(field for pair in field_pairs for field in pair))

    def unpack(self, packed: Column) -> dict[str, Column]:
        """Decode a packed struct into its original columns."""
        priority = (
            {self.highest: F.bitwise_not(packed[self.highest])} if self.highest else {}
        )
        return {name: packed[name] for name in self.least} | priority


def keep_best(
    rows: DataFrame,
    key: Sequence[str],
    priority_col: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Keep one row per `key`, preferring the highest `priority_col`, then the lowest remaining columns in order.

    Null keys compare equal. `extra_aggs` are additional aggregates over all rows of a key, such as a row count.
    """
    preference = Preference.among(rows, key, priority_col)
    aggregates = [expr.alias(name) for name, expr in extra_aggs.items()]
    return (
        rows.groupBy(*key)
        .agg(F.min(preference.pack()).alias("_best"), *aggregates)
        .withColumns(preference.unpack(F.col("_best")))
        .select(*rows.columns, *extra_aggs)
    )


def _to_signed_changes(
    best_rows: DataFrame, key: Sequence[str], preference: Preference
) -> DataFrame:
    """For each key whose preferred row changed, emit the `new` row with `sign` 1 and any `old` row with `sign` -1."""
    return (
        best_rows.filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            *key,
            F.stack(F.lit(2), F.lit(1), "new", F.lit(-1), "old").alias("sign", "row"),
        )
        .filter(F.col("row").isNotNull())
        .withColumns(preference.unpack(F.col("row")))
    )


def compute_dedup_changes(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    priority_col: str | None = None,
) -> DataFrame:
    """Compute the changes that `incoming` rows make to the preferred row of each key in `existing`.

    A newly preferred row has `sign` 1, and the existing row it replaces has -1. Applying these changes
    to a total keeps it exact, and replayed rows produce no changes. Existing rows are prefiltered by
    the incoming keys before the shuffle.
    """
    preference = Preference.among(incoming, key, priority_col)
    packed = preference.pack()
    candidates, _ = sifted(
        existing.select(*incoming.columns, F.lit(True).alias("_is_stored")),
        incoming,
        key,
    )
    by_key = candidates.unionByName(incoming, allowMissingColumns=True).groupBy(*key)
    best_rows = by_key.agg(
        F.min(F.when(F.col("_is_stored"), packed)).alias("old"),
        F.min(packed).alias("new"),
    )
    return _to_signed_changes(best_rows, key, preference).select(
        *incoming.columns, "sign"
    )


def stream_dedup_changes(
    stream: DataFrame, key: Sequence[str], priority_col: str | None = None
) -> DataFrame:
    """Emit each micro-batch's changes, as in `compute_dedup_changes`, for a streaming query in update mode.

    The state for a key holds its distinct rows, each tagged with its batch timestamp, which distinguishes
    the current preferred row from the preferred row before this batch.
    """
    preference = Preference.among(stream, key, priority_col)
    arrivals = stream.select(
        *key,
        F.struct(preference.pack().alias("row"), F.now().alias("batch")).alias(
            "arrival"
        ),
    )
    prior_arrivals = F.filter("arrivals", lambda arrival: arrival["batch"] != F.now())
    best_rows = (
        arrivals.groupBy(*key)
        .agg(F.collect_set("arrival").alias("arrivals"))
        .select(
            *key,
            F.array_min(prior_arrivals)["row"].alias("old"),
            F.array_min("arrivals")["row"].alias("new"),
        )
    )
    return _to_signed_changes(best_rows, key, preference).select(
        *stream.columns, "sign"
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum `sign` per distinct row and drop rows that cancel out. On a full changelog, this yields the current rows."""
    value_cols = [name for name in changes.columns if name != "sign"]
    return (
        changes.groupBy(*value_cols)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter(F.col("sign") != 0)
    )
