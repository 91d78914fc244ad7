"""Pack documents into training sequences in id order, choosing split points by dynamic programming.

Splitting at a document boundary is free, while splitting at a sentence boundary incurs a truncation
penalty. The chosen splits minimise padding plus penalties. The optimal predecessor of each split is the
lowest-cost split within the preceding window, which a monotonic queue provides in constant time.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.llm.batches import (
    Batches,
    rebatch_by_size,
    numbers,
    lengths_to_offsets,
    concat_ranges,
)
from bannerlake.llm.columns import required_partitions
from bannerlake.llm.tokenizing import (
    TOKEN_DTYPE,
    BatchTokenizer,
    TokenizedBatch,
    read_tokenizer,
)
from bannerlake.workspace import create_local_df

# Beyond this limit partition size grows instead, which bounds the id sample and the broadcast range table.
MAX_PARTITIONS = 65_536
_SAMPLED_IDS_PER_PARTITION = 16
_SEQUENCES_PER_PARTITION = 1 << 32
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting inside a document, measured in padding tokens.

    Sentences longer than `long_sentence` tokens or the window may also be split at evenly spaced offsets.
    """

    between_sentences: int = 16
    inside_sentence: int = 64
    long_sentence: int = 64


def find_candidate_splits(
    tokens: TokenizedBatch, window: int, penalties: SplitPenalties
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate split offsets and their penalties. Offsets start at 0 and are at most `window` apart."""
    ends = np.sort(np.concatenate([[0], tokens.text_ends, tokens.sentence_ends]))
    boundaries = ends[np.diff(ends, prepend=-1) > 0]
    lengths = np.diff(boundaries)
    split_counts = (lengths - 1) // min(penalties.long_sentence, window)
    sentence_idx = np.repeat(np.arange(len(lengths)), split_counts)
    forced_splits = boundaries[sentence_idx] + concat_ranges(1, split_counts) * lengths[
        sentence_idx
    ] // (split_counts[sentence_idx] + 1)
    offsets = np.sort(np.concatenate([boundaries, forced_splits]))
    costs = np.full(len(offsets), penalties.between_sentences)
    costs[np.searchsorted(offsets, forced_splits)] = penalties.inside_sentence
    costs[np.searchsorted(offsets, tokens.text_ends)] = 0
    return offsets, costs


def find_optimal_splits(
    offsets: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return splits from the first offset to the last, at most `window` apart, minimising padding plus penalties.

    Total padding up to a split is `window` times the sequence count, minus the split's offset. The offset
    is the same for every path to that split, so path cost only counts windows and penalties.
    """
    predecessors = [0] * len(offsets)
    min_queue = deque([(0, offsets[0], 0)])
    for idx in range(1, len(offsets)):
        offset = offsets[idx]
        while min_queue[0][1] < offset - window:
            min_queue.popleft()
        cost, _, predecessors[idx] = min_queue[0]
        cost += window + penalties[idx]
        while min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, offset, idx))
    path = [len(offsets) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [offsets[idx] for idx in reversed(path)]


def _build_sequences(
    doc_ids: pa.Array, tokens: TokenizedBatch, splits: np.ndarray, first_id: int
) -> pa.RecordBatch:
    """Build the sequences between consecutive `splits`. Each piece ends at a sequence or document boundary."""
    doc_offsets = np.concatenate([[0], tokens.text_ends])
    boundaries = np.union1d(splits, doc_offsets)
    starts = boundaries[:-1]
    doc_idx = np.searchsorted(doc_offsets, starts, "right") - 1
    pieces = pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - doc_offsets[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "offset": starts - splits[np.searchsorted(splits, starts, "right") - 1],
        }
    )
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(splits) - 1),
            "n_tokens": np.diff(splits),
            "token_ids": [
                tokens.ids[start:stop].tobytes()
                for start, stop in zip(splits, splits[1:])
            ],
            "pieces": pa.ListArray.from_arrays(
                np.searchsorted(boundaries, splits), pieces.to_struct_array()
            ),
        }
    )


def _compute_range_bounds(
    keyed_df: DataFrame, run_documents: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range boundaries for the `place` sort key and the partition count of each range.

    Each range maps to one partition, except that a hot key too large for one gets its own multi-partition range.
    """
    row_count = keyed_df.count()
    run_documents = max(run_documents, 1 + row_count // MAX_PARTITIONS)
    num_partitions = 1 + row_count // run_documents
    keys_df = keyed_df.groupBy("place").agg(
        required_partitions(F.count("*"), run_documents).alias("runs")
    )
    # There are fewer hot keys than partitions, so the sample includes all of them.
    sample_df = keys_df.orderBy(F.desc("runs"), F.xxhash64("place"), "place").limit(
        num_partitions * _SAMPLED_IDS_PER_PARTITION
    )
    keys, partitions_per_key = map(
        numbers, sample_df.toArrow().sort_by("place").columns
    )
    hot_keys = keys[partitions_per_key > 1]
    quantiles = keys[np.arange(1, num_partitions) * len(keys) // num_partitions]
    bounds = np.unique(
        np.concatenate([quantiles, hot_keys, np.nextafter(hot_keys, np.inf)])
    )
    partition_counts = np.ones(len(bounds) + 1, np.int64)
    partition_counts[np.searchsorted(bounds, hot_keys, "right")] = partitions_per_key[
        partitions_per_key > 1
    ]
    return bounds, partition_counts


def _range_partition_documents(docs_df: DataFrame, run_documents: int) -> DataFrame:
    """Range-partition and sort by id, one `run` per partition. Unlike `repartitionByRange`, this is deterministic."""
    keyed_df = docs_df.withColumn(
        "place", F.coalesce(F.col("doc_id").cast("double"), F.lit(-(2.0**64)))
    )
    bounds, partition_counts = _compute_range_bounds(keyed_df, run_documents)
    splits = [-np.inf, *bounds.tolist(), 2.0**64, np.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="place", outputCol="range"
    ).transform(keyed_df)
    range_rows = zip(
        range(len(partition_counts)),
        lengths_to_offsets(partition_counts).tolist(),
        partition_counts.tolist(),
    )
    ranges_df = F.broadcast(
        create_local_df(
            docs_df.sparkSession, range_rows, "range double, first_run int, runs int"
        )
    )
    partition_id = F.col("first_run") + F.when(
        F.col("runs") > 1, F.pmod(F.hash("text"), "runs")
    ).otherwise(0)
    assigned_df = bucketed_df.join(ranges_df, "range", "left").select(
        partition_id.alias("run"), "doc_id", "text"
    )
    return assigned_df.repartitionById(
        int(partition_counts.sum()), "run"
    ).sortWithinPartitions("doc_id", "text")


def pack_documents(
    docs_df: DataFrame,
    window: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
    run_documents: int = 8192,
    batch_bytes: int = 2 << 20,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`), append `end_id` to each, and pack sequences of at most `window` tokens.

    Returns one row per sequence: `sequence_id`, `n_tokens`, `token_ids` (little-endian 32-bit, unpadded),
    `pieces` (`doc_id`, `start` in the document, `length`, `doc_tokens`, `offset` in the sequence) and `padding`,
    the number of tokens needed to fill the window, or 0 if the sequence length is a power of two.

    Sequence ids increase with document ids but are not consecutive. Each task streams a partition of about
    `run_documents` rows and packs whole documents in batches of `batch_bytes`, wasting under one window per batch.

    Null or empty texts produce only `end_id`, and long texts span multiple sequences. Null ids sort first.
    Rows with duplicate ids are all packed, in an order determined by their text, and hot ids are spread over
    multiple partitions. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    min_length = min(window, penalties.long_sentence, run_documents)
    if (
        min_length < 1
        or min(penalties.between_sentences, penalties.inside_sentence) < 0
    ):
        raise ValueError(
            "Lengths must be positive, and penalties must not be negative."
        )
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Batches) -> Batches:
        tokenizer = BatchTokenizer(tokenizer_broadcast.value)
        sequence_count = 0
        for batch in rebatch_by_size(batches, "text", batch_bytes):
            tokens = tokenizer.encode(batch["text"], end_id)
            offsets, costs = find_candidate_splits(tokens, window, penalties)
            splits = np.array(
                find_optimal_splits(offsets.tolist(), costs.tolist(), window)
            )
            yield _build_sequences(
                batch["doc_id"],
                tokens,
                splits,
                batch["run"][0].as_py() * _SEQUENCES_PER_PARTITION + sequence_count,
            )
            sequence_count += len(splits) - 1

    partitioned_df = _range_partition_documents(
        docs_df.select(F.col("doc_id").cast("long"), "text"), run_documents
    )
    padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    return partitioned_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA).withColumn(
        "padding", padding
    )


def explode_sequence_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its fields, `sequence_id` and slice of `token_ids`."""
    pieces_df = sequences_df.select(F.inline("pieces"), "sequence_id", "token_ids")
    start, length = (
        (F.col(name) * TOKEN_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    return pieces_df.withColumn(
        "token_ids", F.substring("token_ids", start + 1, length)
    )
