"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def document_key() -> Column:
    """Return a composite key of `doc_id` and text hash, to distinguish documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def required_partitions(size: Column, partition_size: int) -> Column:
    """Return the number of partitions of `partition_size` needed to hold `size`, with a minimum of 1."""
    return F.greatest(F.ceil(size / partition_size), F.lit(1)).cast("int")
