"""Many-to-one joins that handle key skew on the many side."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

from bannerlake.functions.measures import total
from bannerlake.sizing import get_conf_bytes
from bannerlake.workspace import checkpoint_with_metrics

ROWS_PER_SALT = 2_000
MAX_SALTS = 4096
# No key outside the 10,000 most frequent can hold more than 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
# A bitmap of this many 64-bit words stays selective up to about ten million keys.
MOST_BITMAP_WORDS = 1 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size in a broadcast table, assuming arrays and structs hold numeric values."""
    num_slots = sum(
        len(field.dataType) + 1 if isinstance(field.dataType, StructType) else 1
        for field in table.schema
    )
    size = F.lit(16 + 16 * num_slots).cast("long")
    for field in table.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size += F.coalesce(F.octet_length(field.name), F.lit(0))
        elif isinstance(field.dataType, ArrayType):
            size += F.coalesce(8 * F.array_size(field.name), F.lit(0))
    return size


class LookupTable:
    """A table with at most one row per `key`, checkpointed and sized to choose a join strategy.

    Uses a broadcast join if its estimated size is within the session's threshold, and a salted join otherwise.
    """

    def __init__(self, table: DataFrame, *key: str):
        self.key = list(key)
        self.table, metrics = checkpoint_with_metrics(
            table, size=total(_estimate_row_bytes(table))
        )
        self.fits_in_memory = metrics["size"] <= get_broadcast_threshold(
            table.sparkSession
        )

    def attach(
        self, rows: DataFrame, how: str = "inner", keys_like: DataFrame | None = None
    ) -> DataFrame:
        """Join the table to `rows`; `how` is inner, left, semi or anti. See `salted_join` for `keys_like`."""
        if self.fits_in_memory:
            return rows.join(F.broadcast(self.table), self.key, how)
        return salted_join(rows, self.table, self.key, how, keys_like=keys_like)


def sifted(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows`, without shuffling them, into possible matches and definite non-matches for the keys in `wanted`.

    Null keys compare equal. The keys are broadcast as a bounded-size bitmap of their hashes (a single-hash
    Bloom filter), so the first DataFrame may contain false positives.
    """
    word_index = F.pmod(
        F.shiftright(F.xxhash64(*key), 6), F.lit(MOST_BITMAP_WORDS)
    ).alias("_word")
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod(F.xxhash64(*key), F.lit(64)).cast("int"),
    )
    bitmap = wanted.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    might_match = bit_mask.bitwiseAND(F.zeroifnull("_bits")) != 0
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a `table` with one row per key, salting hot keys to spread them across tasks.

    Only hot keys are salted, each in proportion to its row count, so little of the table is replicated. Unlike
    AQE skew handling, this also works when an aggregation on the same key precedes or follows the join.
    Key frequencies are counted from `rows`; to avoid computing it twice, pass a cheaper DataFrame with a similar
    key distribution as `keys_like`. This affects only how the work is distributed, never the result.
    """
    hot_keys = (
        (rows if keys_like is None else keys_like)
        .groupBy(*key)
        .count()
        .filter(F.col("count") > rows_per_salt)
        .orderBy(F.desc("count"), *key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_key_salts = F.least(F.ceil(F.col("count") / rows_per_salt), F.lit(MAX_SALTS))
    # Wrap the key in a struct so that null keys match and are salted like any other.
    salt_counts = F.broadcast(
        hot_keys.select(F.struct(*key).alias("_key"), hot_key_salts.alias("_salts"))
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key", F.struct(*key)).join(salt_counts, "_key", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    # Include the partition id in the hash so that exact duplicates are also spread across salts.
    salted_rows = with_salt(
        rows, F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), num_salts)
    )
    replicated_table = with_salt(
        table, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_rows.join(replicated_table, [*key, "_salt"], how).drop("_salt")
