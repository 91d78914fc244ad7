"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced Hamming distance.

When split into r + k disjoint parts, fingerprints within Hamming distance r match on at least k parts, so
only those sharing a bucket keyed on some k parts are compared (Manku, Jain and Das Sarma, 2007).

Each task stores its fingerprints as 64 bit planes, where one machine word holds the same bit position for
a block of 64 fingerprints. A few bitwise operations update 64 distance counters at once, and a block is
pruned as soon as all of its counters exceed r.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bannerlake.llm.batches import (
    Batches,
    iter_byte_strings,
    get_group_offsets,
    numbers,
    concat_ranges,
    rebatch_by_group,
)
from bannerlake.llm.links import (
    TILE_KEY,
    find_local_roots,
    label_components_by_min_node,
    partition_by_tile,
    assign_tiles,
)
from bannerlake.llm.working import ScratchTables
from bannerlake.operators.joins import salted_join

SHINGLE_SEED = 42
BITS = 64

# Each chunk ends on a word boundary and is small enough for its word count to fit in 16 bits.
_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")
_BATCH_ROWS = 4096
_PLANES_BETWEEN_CHECKS = 8
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(BITS + 1)], np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _iter_shingle_batches(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield word shingles one text chunk at a time to limit memory use on very long texts."""
    words, word_count = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        word_count += len(chunk_words)
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        yield zip(*(islice(words, offset, None) for offset in range(shingle_words)))
    if 0 < word_count < shingle_words:
        yield [words]


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes."""
    bit_votes = np.zeros(BITS, np.int64)
    for shingles in _iter_shingle_batches(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
            np.uint64,
        )
        bit_votes += 2 * _unpack_bits(hashes).sum(axis=0, dtype=np.uint16).astype(
            np.int64
        ) - len(hashes)
    return int.from_bytes(
        np.packbits(bit_votes > 0, bitorder="little").tobytes(), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of each full text, splitting words on ASCII whitespace and lowercasing ASCII letters.

    A text with fewer than `shingle_words` words forms a single shingle. Null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                compute_fingerprint(data, shingle_words)
                for data in iter_byte_strings(texts)
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_fingerprints, "long")(text)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: bit `lane` of word [plane, block] is bit `plane` of fingerprint 64 * block + lane."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % BITS))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> np.ndarray:
    """Compare each signed fingerprint with its [start, stop) range; return 2 x N index pairs within `radius` bits."""
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(stops > starts, (stops - 1) // BITS - starts // BITS + 1, 0)
    query_idx, block_idx = np.repeat(
        np.arange(len(starts)), block_counts
    ), concat_ranges(starts // BITS, block_counts)
    before_start, before_stop = (
        _LOW_BIT_MASKS[np.clip(bound[query_idx] - BITS * block_idx, 0, BITS)]
        for bound in (starts, stops)
    )
    active_mask = before_stop & ~before_start

    # One row per counter bit. Counters are initialised so that they overflow when the distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    initial_counters = _LOW_BIT_MASKS[
        [BITS * (~radius >> digit & 1) for digit in range(counter_bits)]
    ]
    counters = np.repeat(initial_counters[:, None], len(active_mask), axis=1)
    for first_plane in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        queries = fingerprints[query_idx]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            diff_a, diff_b = (
                planes[bit, block_idx] ^ (-(queries >> bit & 1)).view(np.uint64)
                for bit in (plane, plane + 1)
            )
            # Use a carry-save adder to add two difference planes to the lowest counter bit, producing one carry.
            partial_sum = diff_a ^ diff_b
            carry = diff_a & diff_b | counters[0] & partial_sum
            counters[0] ^= partial_sum
            for digit in counters[1:]:
                digit ^= carry
                carry &= ~digit
            active_mask &= ~carry
        active_idx = np.flatnonzero(active_mask)
        query_idx, block_idx, active_mask, counters = (
            query_idx[active_idx],
            block_idx[active_idx],
            active_mask[active_idx],
            counters[:, active_idx],
        )
        if not len(active_mask):
            break
    match_idx, lane = np.nonzero(_unpack_bits(active_mask))
    return np.stack([query_idx[match_idx], BITS * block_idx[match_idx] + lane])


def _build_spanning_forest(radius: int, batches: Batches) -> Batches:
    """Yield spanning forest edges for the matches between each row and the preceding `hosts` rows in its tile."""
    for batch in rebatch_by_group(batches, TILE_KEY, _BATCH_ROWS):
        fingerprints = numbers(batch["node"].field("fingerprint"))
        offsets = get_group_offsets(batch, TILE_KEY)
        candidate_counts = np.add.reduceat(
            numbers(batch["hosts"]), offsets[:-1], dtype=np.int64
        )
        starts = np.repeat(offsets[:-1], np.diff(offsets))
        stops = np.minimum(
            starts + np.repeat(candidate_counts, np.diff(offsets)),
            np.arange(len(batch)),
        )
        roots = find_local_roots(
            len(batch), *find_pairs_within_radius(fingerprints, starts, stops, radius)
        )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "a": batch["node"].take(non_roots),
                "b": batch["node"].take(roots[non_roots]),
            }
        )


def build_key_masks(radius: int, key_parts: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` match on at least one. The sign bit is excluded.

    The parts are interleaved so that the first bit planes already distinguish fingerprints within a bucket.
    """
    num_parts = radius + key_parts
    part_masks = [
        sum(1 << bit for bit in range(first_bit, BITS - 1, num_parts))
        for first_bit in range(num_parts)
    ]
    return [sum(subset) for subset in combinations(part_masks, key_parts)]


def _bucket_keys(fingerprint: Column, masks: list[int]) -> Column:
    return F.array(
        *(
            F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )


def group_by_simhash(
    docs_df: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    key_parts: int = 2,
    tile_rows: int = 2048,
) -> DataFrame:
    """Group documents (`doc_id`, `text`) into connected components, linking fingerprints within `max_distance` bits.

    Returns `doc_id`, `fingerprint` and `component_id`, the minimum id in the component. The search has no
    false negatives. Fingerprints are deduplicated first, and buckets with more than `tile_rows` distinct
    fingerprints are split into tiles of that size and compared across the cluster.

    `key_parts` affects performance only. With the defaults, each fingerprint maps to six buckets with 31- or
    32-bit keys, giving at most about 25 random collisions per bucket for 50 billion documents.

    Null and blank texts have fingerprint 0 and are matched normally. Each row counts as a document, so
    duplicate rows are preserved; rows with a null id are dropped. Other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    if min(shingle_words, key_parts) < 1 or not 0 <= max_distance < BITS - key_parts:
        raise ValueError(
            "A shingle needs a word, a key needs a part, and the distance runs from 0 to 63 - key_parts."
        )
    tables = ScratchTables(docs_df.sparkSession, "simhash")
    valid_df = docs_df.filter(F.col("doc_id").isNotNull())
    fingerprints_df = tables.store(
        "prints",
        valid_df.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        ),
    )
    distinct_df = tables.store(
        "distinct",
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
    )

    bucketed_df = distinct_df.select(
        F.struct("first_id", "fingerprint").alias("node"),
        F.explode(
            _bucket_keys(F.col("fingerprint"), build_key_masks(max_distance, key_parts))
        ).alias("bucket"),
        F.lit(True).alias("resident"),
    )
    # Hamming distance is symmetric, so only the upper triangle of a large bucket's tile grid is needed.
    tiled_df = assign_tiles(bucketed_df, tile_rows).filter(
        F.col("host_part") <= F.col("visitor_part")
    )
    node_type = bucketed_df.schema["node"].dataType.simpleString()
    components_df = label_components_by_min_node(
        partition_by_tile(tiled_df).mapInArrow(
            partial(_build_spanning_forest, max_distance),
            f"a {node_type}, b {node_type}",
        )
    )

    groups_df = distinct_df.join(
        components_df.select("node.fingerprint", "smallest"), "fingerprint", "left"
    ).select(
        "fingerprint", F.coalesce("smallest.first_id", "first_id").alias("component_id")
    )
    return salted_join(fingerprints_df, groups_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the minimum id in each `group_by_simhash` group, preserving all columns.

    If several rows share that id, keep one whose text sorts first.
    """
    groups_df = group_by_simhash(docs_df, shingle_words, max_distance)
    canonical_ids_df = groups_df.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    other_cols = [
        f"`{name.replace('`', '``')}`"
        for name in docs_df.columns
        if name not in ("doc_id", "text")
    ]
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked_df = docs_df.select(
        "doc_id",
        "text",
        F.struct("doc_id", *other_cols).alias("rest"),
        row_num.alias("turn"),
    )
    deduped_df = ranked_df.filter(F.col("turn") == 1).join(
        canonical_ids_df, "doc_id", "semi"
    )
    return deduped_df.select("text", "rest.*").to(docs_df.schema)
