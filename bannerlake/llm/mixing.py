"""Mix data sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

The budget is measured in blocks. The highest-quotient method allocates them across sources and then across
each source's shards, so every shard has an integer quota before any text is sampled. Each shard is treated
as a circular buffer of documents in seeded order, and its quota is read starting at a seeded block offset.
Sampling contiguous blocks splits at most two documents per shard and uses every word before repeating any.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bannerlake.llm.batches import numbers
from bannerlake.workspace import checkpoint, create_local_df

# A mix lists its sources explicitly. One row per source is collected to the driver and broadcast.
MAX_SOURCES = 100_000
# A single task allocates quotas for all of a source's shards, so beyond this limit shard size grows instead.
MAX_SHARDS = 16_384

Weights = Mapping[str | None, float]


def apportion_sainte_lague(
    weights: np.ndarray, total: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate `total` units by highest quotient (weight / 1, weight / 3, weight / 5, ...), subject to `caps`.

    Ties go to the lowest index. Zero-weight entries get nothing, and units beyond the caps stay unallocated.
    """
    caps = np.where(weights > 0, caps, 0)
    if total >= caps.sum():
        return caps
    # Binary search for a scale that allocates most units, so only the remainder is assigned one at a time.
    allocations = np.zeros(len(weights), np.int64)
    low = 0.0
    high = float((caps[weights > 0] / weights[weights > 0]).max())
    while low < (scale := (low + high) / 2) < high:
        rounded = np.minimum(np.floor(weights * scale + 0.499), caps).astype(np.int64)
        if rounded.sum() <= total - len(weights):
            allocations, low = rounded, scale
        else:
            high = scale
    heap = [
        (-weights[idx] / (2 * allocations[idx] + 1), idx)
        for idx in np.flatnonzero(allocations < caps)
    ]
    heapq.heapify(heap)
    for _ in range(total - allocations.sum()):
        _, idx = heapq.heappop(heap)
        allocations[idx] += 1
        if allocations[idx] < caps[idx]:
            heapq.heappush(heap, (-weights[idx] / (2 * allocations[idx] + 1), idx))
    return allocations


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` in proportion to `weights`, redistributing any excess over a cap to the other entries."""
    targets = np.zeros(len(weights))
    below_cap = weights > 0
    while below_cap.any():
        targets[below_cap] = (
            (budget - targets[~below_cap].sum())
            * weights[below_cap]
            / weights[below_cap].sum()
        )
        above_cap = targets > caps
        if not above_cap.any():
            break
        targets[above_cap] = caps[above_cap]
        below_cap &= ~above_cap
    return targets


def _count_documents_by_source(docs_df: DataFrame) -> dict[str | None, int]:
    """Return the document count per source, in code point order with nulls last."""
    counts = (
        docs_df.groupBy("source")
        .count()
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"A mix takes at most {MAX_SOURCES} sources; group them first."
        )
    return dict(counts)


def assign_cyclic_weights(docs_df: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling `pattern` over the sources in code point order, with nulls last."""
    return dict(zip(_count_documents_by_source(docs_df), cycle(pattern)))


def _assign_shards(
    docs_df: DataFrame,
    counts: Mapping[str | None, int],
    shard_documents: int,
    seed: int,
) -> DataFrame:
    """Add word counts and hash each document to a shard, scaling the shard count with the source's size."""
    source_rows = [
        (source, source_idx, min(1 + count // shard_documents, MAX_SHARDS))
        for source_idx, (source, count) in enumerate(counts.items())
    ]
    sources_df = create_local_df(
        docs_df.sparkSession, source_rows, "name string, party int, shards int"
    )
    sized_df = docs_df.select(
        "doc_id",
        "source",
        F.struct("*").alias("document"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
        .cast("long")
        .alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    joined_df = sized_df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    )
    return joined_df.withColumn("shard", F.pmod("draw", "shards"))


def _allocate_shard_quotas(
    shards_df: DataFrame, block_words: int, max_repeats: int
) -> DataFrame:
    """Allocate each source's block quota (`seats`) across its shards in proportion to their sizes."""

    def allocate_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("shard")
        sizes = numbers(table["shard_size"])
        quotas = apportion_sainte_lague(
            sizes, table["seats"][0].as_py(), -(-sizes * max_repeats // block_words)
        )
        return table.drop_columns("seats").append_column("quota", pa.array(quotas))

    schema = "party int, shard long, shard_size long, source_size long, target double, quota long"
    return shards_df.groupBy("party").applyInArrow(allocate_quotas, schema)


def _select_spans(block_words: int, max_repeats: int, seed: int) -> Column:
    """Return the spans of the document at `position` that overlap the sampled blocks on each pass over the shard."""
    shard_size = F.col("shard_size")
    first_block = F.pmod(
        F.xxhash64(F.lit(seed), "party", "shard"),
        F.greatest(F.ceil(shard_size / block_words), F.lit(1)),
    )
    sample_start = first_block * block_words
    sample_end = sample_start + F.least(
        F.col("quota") * block_words, shard_size * max_repeats
    )

    def build_span(epoch: Column) -> Column:
        start = F.col("position") + epoch * shard_size
        first_word = F.greatest(sample_start - start, F.lit(0))
        return F.struct(
            first_word.alias("first_word"),
            (F.least(sample_end - start, "size") - first_word).alias("words"),
        )

    return F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(max_repeats)), build_span),
        lambda span: span["words"] > 0,
    )


def plan_mix(
    docs_df: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int = 16,
    shard_documents: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan for a mix sized at `budget_share` of the corpus word count.

    `docs_df` must have `doc_id`, `text` and `source`. Each output row has `doc_id`, `source`, the word count
    `size`, the source's `source_size` and `target`, the sampled `spans` (`first_word`, `words`; one per repeat)
    and their total word count `taken`. The input row is nested in `document` to avoid column name collisions.

    Targets are proportional to `weights` and capped at `max_repeats` times the source size; no word is sampled
    more than `max_repeats` times. The result is deterministic for a given input and seed, regardless of
    partitioning. Null is treated as a separate source, and sources missing from `weights` are not sampled.
    Null and blank texts have size 0 and no spans. Duplicate rows and null ids are treated as ordinary
    documents. Empty input returns an empty DataFrame.
    """
    if (
        min(block_words, max_repeats, shard_documents) < 1
        or min([budget_share, *weights.values()]) < 0
    ):
        raise ValueError(
            "Sizes and repeats must be positive, and weights and the budget must not be negative."
        )
    counts = _count_documents_by_source(docs_df)
    sharded_df = _assign_shards(docs_df, counts, shard_documents, seed)
    shard_sizes_df = checkpoint(
        sharded_df.groupBy("party", "shard").agg(F.sum("size").alias("shard_size"))
    )

    words_by_source = dict(shard_sizes_df.groupBy("party").sum("shard_size").collect())
    sizes = np.array(
        [words_by_source[source_idx] for source_idx in range(len(counts))], np.int64
    )
    source_weights = np.array([weights.get(source, 0) for source in counts], np.float64)
    targets = allocate_capped_budget(
        source_weights, sizes * max_repeats, budget_share * sizes.sum()
    )
    source_quotas = apportion_sainte_lague(
        targets,
        round(targets.sum() / block_words),
        -(-sizes * max_repeats // block_words),
    )
    sources_df = create_local_df(
        docs_df.sparkSession,
        zip(
            range(len(counts)), sizes.tolist(), targets.tolist(), source_quotas.tolist()
        ),
        "party int, source_size long, target double, seats long",
    )
    quotas_df = _allocate_shard_quotas(
        shard_sizes_df.join(F.broadcast(sources_df), "party"), block_words, max_repeats
    )

    window = (
        Window.partitionBy("party", "shard")
        .orderBy("draw", "doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets_df = sharded_df.withColumn(
        "position", F.sum("size").over(window) - F.col("size")
    ).join(quotas_df, ["party", "shard"])
    spans_df = offsets_df.withColumn(
        "spans", _select_spans(block_words, max_repeats, seed)
    )
    sampled_words = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span["words"]
    )
    return spans_df.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "spans",
        "document",
    )


def apply_mix_plan(plan_df: DataFrame) -> DataFrame:
    """Return one row per planned span with the original columns, slicing the text for partial spans."""
    spans_df = plan_df.select("document", "size", F.inline("spans"))
    text = F.col("document.text")
    words = F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)
    sliced_text = F.array_join(
        F.slice(words, F.col("first_word").cast("int") + 1, F.col("words").cast("int")),
        "",
    )
    sampled_text = F.when(F.col("words") == F.col("size"), text).otherwise(sliced_text)
    return spans_df.select(
        F.col("document").withField("text", sampled_text).alias("document")
    ).select("document.*")
