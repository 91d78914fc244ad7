"""Remove all substrings duplicated anywhere in a corpus using suffix arrays (based on Lee et al., 2022).

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the
smallest hash of the n-grams it contains, so equal windows have equal anchors. A *segment* is a run of
consecutive windows with the same anchor. Sharding segments by anchor therefore co-locates all occurrences
of a window in one shard, where they are adjacent in the suffix array.

Three steps reduce shard size and skew without missing any duplicates. Anchors that occur only once are
dropped. Identical segments are deduplicated. Skewed anchors with many distinct segments, such as those at
the edges of a common passage, are split by re-anchoring their segments on longer n-grams.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bannerlake.llm.batches import (
    Batches,
    rebatch_by_size,
    iter_byte_strings,
    get_bytes_and_offsets,
    numbers,
    lengths_to_offsets,
    concat_ranges,
)
from bannerlake.llm.columns import document_key
from bannerlake.llm.induced_sort import MAX_LCP, sort_suffixes
from bannerlake.llm.spill import SpillConfig
from bannerlake.llm.working import ScratchTables
from bannerlake.operators.joins import salted_join

# Hash text in batches small enough for the intermediate arrays to fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 16
_READ_BATCH_BYTES = 4 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_END, _SEPARATOR, _FIRST_BYTE = 0, 1, 2


def compute_window_anchors(
    data: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window in `data` and whether it equals the hash of the window's first n-gram."""
    hashes, width = data.astype(np.uint64), 1
    while step := min(width, gram - width):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 3 * width + step, 1 << 64))
            + hashes[step:]
        )
        width += step
    hashes = (hashes * np.uint64(_HASH_MULTIPLIER)).view(np.int64)
    min_hashes, width = hashes, gram
    while step := min(width - gram + 1, window - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width += step
    return min_hashes, hashes[: len(min_hashes)] == min_hashes


def _split_into_segments(texts: pa.RecordBatch, window: int, gram: int) -> Batches:
    """Split texts into segments. A segment whose anchor `recurs` within it may contain duplicate windows."""
    data, offsets = get_bytes_and_offsets(texts["data"])
    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    text_bounds = np.concatenate([offsets, window_ends])
    for base in range(0, len(data) - window + 1, _HASH_BATCH_BYTES):
        anchors, starts_with_anchor = compute_window_anchors(
            data[base : base + _HASH_BATCH_BYTES + window - 1], window, gram
        )
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        is_boundary[
            text_bounds[(text_bounds >= base) & (text_bounds < base + len(anchors))]
            - base
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        # Periodic text has the same anchor throughout. Splitting it into equal parts yields mostly duplicates.
        extra_splits = (np.diff(boundaries) - 1) // window
        is_boundary[
            np.repeat(boundaries[:-1], extra_splits)
            + window * concat_ranges(1, extra_splits)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        anchor_recurs = np.logical_or.reduceat(
            starts_with_anchor & ~is_boundary[1:], boundaries[:-1]
        )
        rows = np.searchsorted(offsets, base + boundaries[:-1], "right") - 1
        in_bounds = base + boundaries[:-1] < window_ends[rows]
        rows, starts, lengths = (
            rows[in_bounds],
            base + boundaries[:-1][in_bounds],
            np.diff(boundaries)[in_bounds] + window - 1,
        )
        digests = [
            xxhash.xxh3_128_digest(data[start : start + n])
            for start, n in zip(starts.tolist(), lengths.tolist())
        ]
        yield pa.record_batch(
            {
                "key": texts["key"].take(rows),
                "copies": texts["copies"].take(rows),
                "start": (starts - offsets[rows]).astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors[starts - base],
                "digest": pa.array(digests, pa.binary()),
                "recurs": anchor_recurs[in_bounds],
            }
        )


def _find_segments(window: int, gram: int, batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "data", _READ_BATCH_BYTES):
        sub_batches = rebatch_by_size([batch], "data", _HASH_BATCH_BYTES)
        if segment_batches := [
            segments
            for texts in sub_batches
            for segments in _split_into_segments(texts, window, gram)
        ]:
            yield pa.concat_batches(segment_batches)


def _extract_segments(batches: Batches) -> Batches:
    for texts in rebatch_by_size(batches, "data", _READ_BATCH_BYTES):
        data, offsets = get_bytes_and_offsets(texts["data"])
        requests = pa.RecordBatch.from_struct_array(texts["wanted"].flatten())
        starts = np.repeat(
            offsets[:-1], numbers(pc.list_value_length(texts["wanted"]))
        ) + numbers(requests["start"])
        stops = starts + numbers(requests["length"])
        segments = [
            data[start:stop].tobytes()
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        yield requests.drop_columns("start").append_column(
            "data", pa.array(segments, pa.binary())
        )


def _find_repeats_in_shard(
    window: int, spill: SpillConfig, batches: Batches
) -> Batches:
    """Yield the byte ranges (`first`, `stop`) covered by runs of duplicate windows in a shard's segments.

    A window is a duplicate if its suffix shares a prefix of `window` bytes with an adjacent suffix array entry.
    """
    metadata_batches: list[pa.RecordBatch] = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for segments in rebatch_by_size(batches, "data", spill.chunk * 16):
            metadata_batches.append(
                segments.drop_columns("data").take(np.arange(len(segments)))
            )
            data, offsets = get_bytes_and_offsets(segments["data"])
            yield np.insert(
                data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
            )
        yield np.array([_END])

    suffix_array, lcp = sort_suffixes(
        spill.joined(iter_symbols(), np.uint16), _FIRST_BYTE + 256, window, spill
    )
    has_duplicate = spill.zeros(len(suffix_array), bool)
    for chunk in spill.chunks(len(suffix_array)):
        matches = chunk.start + np.flatnonzero(lcp[chunk] == window)
        has_duplicate[suffix_array[matches]] = has_duplicate[
            suffix_array[matches - 1]
        ] = True

    for segments in metadata_batches:
        sizes = numbers(segments["length"]) + 1
        offsets = lengths_to_offsets(sizes)
        in_bounds = np.arange(offsets[-1]) + window < np.repeat(offsets[1:], sizes)
        is_repeated = in_bounds & has_duplicate[: offsets[-1]]
        has_duplicate = has_duplicate[offsets[-1] :]
        starts, stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        spans = {
            "first": starts - offsets[rows],
            "stop": stops + window - 1 - offsets[rows],
        }
        yield pa.record_batch({"digest": segments["digest"].take(rows)} | spans)


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """Finds duplicate windows in texts with columns `key`, `data` and `copies` (the occurrence count)."""

    window: int
    shard_bytes: int
    spill: SpillConfig
    tables: ScratchTables

    def _places(self, texts: DataFrame, gram: int) -> DataFrame:
        """Return the locations of segments whose anchor occurs more than once."""
        key_type = texts.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, copies long, start int, length int, anchor long, digest binary, recurs boolean"
        segments = self.tables.store(
            f"found-{gram}",
            texts.mapInArrow(partial(_find_segments, self.window, gram), schema),
        )
        occurrences = F.sum(F.col("copies") + F.col("recurs").cast("long"))
        repeated_anchors = (
            segments.groupBy("anchor")
            .agg(occurrences.alias("occurrences"))
            .filter("occurrences > 1")
            .select("anchor")
        )
        locations = self.tables.store(
            f"places-{gram}",
            salted_join(segments.drop("recurs"), repeated_anchors, ["anchor"], "semi"),
        )
        self.tables.discard(f"found-{gram}")
        return locations

    def _segments_to_sort(
        self, texts: DataFrame, distinct_segments: DataFrame, gram: int
    ) -> DataFrame:
        """Return the bytes of segments that need suffix sorting, with skewed anchors flagged as `crowded`.

        An anchor is skipped if all its segments have duplicates, since all their windows are known to repeat.
        """
        is_skewed = (
            (F.count("*") > 1)
            & (F.sum("length") > self.shard_bytes)
            & F.lit(gram < self.window)
        )
        anchor_stats = distinct_segments.groupBy("anchor").agg(
            is_skewed.alias("crowded"), F.min("copies").alias("fewest_copies")
        )
        request = F.struct(
            "place.start", "length", "anchor", "digest", "copies", "crowded"
        )
        requests = (
            salted_join(
                distinct_segments, anchor_stats.filter("fewest_copies = 1"), ["anchor"]
            )
            .groupBy("place.key")
            .agg(F.sort_array(F.collect_list(request)).alias("wanted"))
        )
        # Duplicate rows share a key, so only one of them needs to be read.
        sources = (
            texts.select("key", "data")
            .filter(F.length("data") >= self.window)
            .dropDuplicates(["key"])
        )
        schema = "length int, anchor long, digest binary, copies long, crowded boolean, data binary"
        return self.tables.store(
            f"segments-{gram}",
            sources.join(requests, "key").mapInArrow(_extract_segments, schema),
        )

    def covered(self, texts: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
        """Return the byte ranges (`key`, `first`, `stop`) covered by duplicate windows. Ranges may overlap."""
        gram, *larger_gram_sizes = gram_sizes
        locations = self._places(texts, gram)
        distinct_segments = locations.groupBy("digest", "anchor", "length").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start")).alias("place"),
        )
        distinct_segments = self.tables.store(f"variants-{gram}", distinct_segments)
        segments = self._segments_to_sort(texts, distinct_segments, gram)
        bytes_by_skew_flag = dict(segments.groupBy("crowded").sum("length").collect())

        window, spill = self.window, self.spill

        def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _find_repeats_in_shard(window, spill, batches)

        shard_id = F.pmod(
            F.xxhash64("anchor"),
            F.lit(math.ceil(bytes_by_skew_flag.get(False, 1) / self.shard_bytes)),
        )
        shards = (
            segments.filter("not crowded")
            .select(shard_id.alias("shard"), "digest", "length", "data")
            .groupBy("shard")
        )
        spans = shards.applyInArrow(
            find_repeats, "digest binary, first long, stop long"
        )
        if True in bytes_by_skew_flag:
            skewed_segments = segments.filter("crowded").select(
                F.col("digest").alias("key"), "data", "copies"
            )
            spans = spans.union(self.covered(skewed_segments, larger_gram_sizes))
        spans = self.tables.store(f"runs-{gram}", spans)
        self.tables.discard(f"segments-{gram}")
        full_segment_spans = distinct_segments.filter("copies > 1").select(
            "digest", F.lit(0), "length"
        )
        located_spans = salted_join(
            locations.select("digest", "key", "start"),
            spans.union(full_segment_spans),
            ["digest"],
        )
        return located_spans.select(
            "key",
            *(
                (F.col("start") + F.col(bound)).alias(bound)
                for bound in ("first", "stop")
            ),
        )


def _merge_intervals(intervals: np.ndarray) -> np.ndarray:
    """Merge sorted intervals that overlap or touch into a flat array of alternating starts and stops."""
    max_stops = np.maximum.accumulate(intervals[:, 1])
    gaps = np.flatnonzero(intervals[1:, 0] > max_stops[:-1])
    return np.concatenate(
        [
            intervals[:1, 0],
            np.column_stack([max_stops[gaps], intervals[gaps + 1, 0]]).ravel(),
            max_stops[-1:],
        ]
    )


def _remove_covered_spans(batches: Batches) -> Batches:
    for texts in rebatch_by_size(batches, "data", _READ_BATCH_BYTES):
        removed_spans, deduped_texts = [], []
        for data, intervals in zip(iter_byte_strings(texts["data"]), texts["covered"]):
            bounds = (
                _merge_intervals(numbers(intervals.values).reshape(-1, 2)).tolist()
                if intervals.is_valid
                else []
            )
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            deduped_texts.append(
                b"".join(
                    data[start:stop]
                    for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], None])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": texts["key"].field("doc_id"),
                "n_bytes": pc.binary_length(texts["data"])
                .fill_null(0)
                .cast(pa.int64()),
                "spans": pa.array(
                    removed_spans,
                    pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
                ),
                "kept": pa.array(deduped_texts, pa.binary()),
            }
        )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2 << 20,
    spill: SpillConfig = SpillConfig(),
) -> DataFrame:
    """Remove every substring of at least `min_bytes` that occurs more than once in `docs` (`doc_id`, `text`).

    Each output row has `doc_id`, the UTF-8 length `n_bytes`, the maximal removed `spans` (`start`, `stop`) and
    the `kept` bytes, which may start or end mid-character. All occurrences are removed, including overlapping
    ones and those within a single document. Matches are computed on the original input and never cross
    document boundaries.

    Each task sorts about `shard_bytes`, which may far exceed its memory: it holds about 30 bytes per segment
    of 400 bytes or more and spills the rest to disk, using about 30 times the shard size.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Each row is a separate
    document, so identical rows count as duplicates. Null ids are passed through and other columns are
    ignored. Empty input produces empty output.
    """
    if not 0 < min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must lie between 1 and {MAX_LCP}")
    texts = docs.select(F.col("doc_id").cast("long"), "text").select(
        document_key().alias("key"),
        F.col("text").cast("binary").alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    gram_sizes = sorted(
        {math.ceil(fraction * min_bytes) for fraction in (0.16, 0.9, 1)}
    )
    search = _RepeatedWindowSearch(
        min_bytes, shard_bytes, spill, ScratchTables(docs.sparkSession, "passages")
    )
    sorted_spans = F.flatten(F.sort_array(F.collect_set(F.array("first", "stop"))))
    spans_by_doc = (
        search.covered(texts, gram_sizes)
        .groupBy("key")
        .agg(sorted_spans.alias("covered"))
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return (
        texts.drop("copies")
        .join(spans_by_doc, "key", "left")
        .mapInArrow(_remove_covered_spans, schema)
    )
