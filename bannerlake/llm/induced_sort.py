"""Build suffix and longest common prefix (LCP) arrays with external-memory induced sorting (SA-IS).

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov (2013). A suffix is *S-type* if it is
smaller than the next suffix and *L-type* otherwise; an *LMS* suffix is an S-type suffix after an L-type one.
Given the sorted LMS suffixes, a forward pass over a priority queue sorts the L-type suffixes and a
backward pass sorts the S-type ones. The LMS suffixes are sorted by ranking the LMS substrings and recursing
on the reduced text of ranks, which is at most half as long.

Arrays that grow with the text are allocated through `SpillConfig`, so memory use is independent of text length.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from bannerlake.llm.spill import (
    UNKNOWN,
    SpillConfig,
    SuffixQueue,
    get_index_dtype,
    get_run_offsets,
)

MAX_LCP = np.iinfo(np.int16).max - 1

SuffixTuples = tuple[np.ndarray, np.ndarray | None]


def _lookahead_offsets(num_suffixes: int) -> np.ndarray:
    """Return a column vector of offsets starting at 0. Fewer suffixes allow a longer lookahead per step."""
    return np.arange(min(1 + 1024 // num_suffixes, 64))[:, None]


def _compute_lcp(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of distinct suffixes, capped at `limits`."""
    lcps = np.zeros(len(left), np.int64)
    active = (text.take(left) == text.take(right)).nonzero()[0]
    start = 1
    while len(active):
        offsets = start + _lookahead_offsets(len(active))
        matches = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        prefix_matches = (
            np.logical_and.accumulate(matches) if len(offsets) > 1 else matches
        )
        lcps[active] = start + prefix_matches.sum(axis=0)
        start += len(offsets)
        active = active[prefix_matches[-1] & (limits[active] > start)]
    return np.minimum(lcps, limits)


def _range_min_lcp(lcps: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the minimum LCP over each range (previous index, index]. Only valid where the index increases."""
    min_lcps = np.empty(len(indices), np.int16)
    min_lcps[1:] = np.minimum.reduceat(np.concatenate([lcps, lcps[:1]]), indices + 1)[
        :-1
    ]
    return min_lcps


def _sort_by_priority(
    priorities: np.ndarray, indices: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by priority, then by index. Indices must fit in `bits` bits."""
    packed = priorities.astype(np.int64) << bits | indices
    packed.sort()
    return packed >> bits, packed & ((1 << bits) - 1)


class _LcpInducer:
    """Computes LCP values for the tuples pushed during an induction pass.

    Consecutive suffixes with the same priority share their first symbol, so their LCP is one plus the
    minimum LCP popped between the two tuples they were induced from.
    """

    def __init__(
        self, num_priorities: int, max_lcp: int, index_dtype: type, spill: SpillConfig
    ):
        self._longest = max_lcp
        self._last_source = spill.zeros(num_priorities, index_dtype)
        self._last_at_most = np.full(max_lcp + 1, -1)

    def induce(
        self,
        batch_offset: int,
        lcps: np.ndarray,
        priorities: np.ndarray,
        sources: np.ndarray,
    ):
        """Return the LCPs of the tuples induced from indices `sources` of a popped batch with the given `lcps`."""
        run_offsets = get_run_offsets(priorities)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        run_priorities = priorities[first]
        min_lcps = _range_min_lcp(lcps, sources)
        prior_batch_min = self._last_at_most.searchsorted(
            self._last_source[run_priorities], "right"
        )
        min_lcps[first] = np.minimum(
            prior_batch_min, np.minimum.accumulate(lcps)[sources[first]]
        )

        self._last_source[run_priorities] = batch_offset + sources[last]
        self._last_at_most[lcps] = np.arange(batch_offset, batch_offset + len(lcps))
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        return np.minimum(min_lcps + 1, self._longest)


class _RecursionLevel:
    """One level of the SA-IS recursion. A suffix's key is twice its first symbol, plus one if it is S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, spill: SpillConfig):
        self.text = text
        self.spill = spill
        self.index = get_index_dtype(max(len(text), alphabet_size))
        self.keys = spill.zeros(
            len(text), np.uint16 if alphabet_size <= 1 << 15 else self.index
        )
        next_key = 1
        for chunk in reversed(spill.chunks(len(text))):
            base_keys = 2 * text[chunk].astype(np.int64)
            diffs = np.diff(base_keys, append=next_key)
            run_ends = np.append(np.flatnonzero(diffs[:-1]), len(diffs) - 1)
            self.keys[chunk] = base_keys + np.repeat(
                diffs[run_ends] > 0, np.diff(run_ends, prepend=-1)
            )
            next_key = int(self.keys[chunk.start])

        position_chunks = (
            np.arange(chunk.start, chunk.stop) for chunk in spill.chunks(len(text))
        )
        self.valleys = spill.joined(
            map(self._valleys_among, position_chunks), self.index
        )
        self._all_counts = self._count(
            (self.keys[chunk] for chunk in spill.chunks(len(text))), alphabet_size
        )
        self._upward_counts = self._count(
            (self.keys[lms] for lms, _ in self._unsorted_valleys()), alphabet_size
        )
        self._upward_counts[::2] = self._all_counts[::2]

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[
            self.keys.take(positions) & 1 > self.keys.take(positions - 1) & 1
        ]

    def _unsorted_valleys(self) -> Iterator[SuffixTuples]:
        return (
            (self.valleys[chunk], None)
            for chunk in self.spill.chunks(len(self.valleys))
        )

    def _count(
        self, key_chunks: Iterable[np.ndarray], alphabet_size: int
    ) -> np.ndarray:
        counts = self.spill.zeros(2 * alphabet_size, self.index)
        for keys in key_chunks:
            np.add.at(counts, keys, self.index(1))
        return counts

    def _push_runs(
        self, queue: SuffixQueue, priority: int, heads: SuffixTuples, max_lcp: int
    ) -> None:
        """Push every suffix that `heads`, the tuples at the front of the queue, would induce at their own priority.

        These suffixes start further left in runs of a repeated symbol, and are pushed in order of run length.
        """
        positions, lcps = heads
        key = self.keys[positions[0]]
        while len(positions):
            lookback = 1 + _lookahead_offsets(len(positions))
            in_run = self.keys.take(positions - lookback, mode="wrap") == key
            depth, sources = (
                np.logical_and.accumulate(in_run) if len(lookback) > 1 else in_run
            ).nonzero()
            positions = positions[sources] - depth - 1
            if max_lcp:
                lcps = np.minimum(_range_min_lcp(lcps, sources) + depth + 1, max_lcp)
                lcps[get_run_offsets(depth)[:-1]] = UNKNOWN
            queue.push(np.full(len(positions), priority), positions, lcps)
            at_max_depth = depth == len(lookback) - 1
            positions = positions[at_max_depth]
            lcps = lcps[at_max_depth] if max_lcp else None

    def _sweep(
        self, seeds: Iterable[SuffixTuples], backward: bool, max_lcp: int
    ) -> SuffixQueue:
        """Run one induction pass: pop suffixes in order and push their L-type predecessors (S-type if `backward`)."""
        counts = self._all_counts[::-1] if backward else self._upward_counts
        queue = SuffixQueue(counts, self.index, self.spill)
        inducer = _LcpInducer(len(counts), max_lcp, self.index, self.spill)
        bits = self.spill.chunk.bit_length()

        def get_priority(keys: np.ndarray) -> np.ndarray:
            return len(counts) - 1 - keys if backward else keys

        def filter_and_sort(
            keys: np.ndarray, mask: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            indices = mask.nonzero()[0]
            return _sort_by_priority(get_priority(keys[indices]), indices, bits)

        for positions, lcps in seeds:
            keys = self.keys.take(positions)
            priorities, indices = filter_and_sort(keys, keys & 1 != backward)
            queue.push(
                priorities, positions[indices], lcps[indices] if max_lcp else None
            )

        last_position = len(self.text) - 1 if backward else 0
        completed_key = -1
        while (batch_offset := queue.popped) < queue.size:
            positions, lcps = queue.pop()
            # Position -1 wraps around to the sentinel, so the backward pass places it correctly.
            keys = self.keys.take(positions - 1)
            priorities, sources = filter_and_sort(
                keys, (keys & 1 == backward) & (keys != completed_key)
            )
            induced_lcps = None
            if max_lcp:
                # Neighbours that differ in key or run length share only a single-symbol run, which is cheap to scan.
                unknown = (lcps == UNKNOWN).nonzero()[0]
                neighbours = np.where(unknown, positions[unknown - 1], last_position)
                lcps[unknown] = _compute_lcp(
                    self.text,
                    neighbours,
                    positions[unknown],
                    np.full(len(unknown), max_lcp),
                )
                last_position = positions[-1]
                induced_lcps = inducer.induce(batch_offset, lcps, priorities, sources)
            predecessors = positions[sources] - 1
            predecessors[predecessors < 0] = len(self.text) - 1
            current_key = int(self.keys[positions[-1]])
            num_runs = (
                priorities.searchsorted(get_priority(current_key), "right")
                if queue.is_stalled()
                else 0
            )
            queue.push(priorities, predecessors, induced_lcps)
            if num_runs:
                heads = predecessors[:num_runs], (
                    induced_lcps[:num_runs] if max_lcp else None
                )
                self._push_runs(queue, get_priority(current_key), heads, max_lcp)
                completed_key = current_key
        return queue

    def induce(
        self, lms_suffixes: Iterable[SuffixTuples], max_lcp: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from that of `lms_suffixes`. LCPs are skipped if `max_lcp` is 0."""
        positions, lcps = self._sweep(lms_suffixes, False, max_lcp).backwards()
        l_type_seeds = (
            (positions[chunk], lcps[chunk])
            for chunk in self.spill.chunks(len(positions))
        )
        return self._sweep(l_type_seeds, True, max_lcp).backwards()

    def name_stretches(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Rank the LMS substrings. Return the reduced text, their sort order and the number of distinct ranks."""
        spill, lms_positions = self.spill, self.valleys
        lms_index = spill.zeros(len(self.text) // 2 + 1, self.index)
        for chunk in spill.chunks(len(lms_positions)):
            lms_index[lms_positions[chunk] // 2] = np.arange(chunk.start, chunk.stop)
        positions, _ = self.induce(self._unsorted_valleys(), 0)
        batches = (
            lms_index.take(self._valleys_among(positions[chunk]) // 2)
            for chunk in spill.chunks(len(positions))
        )
        order = spill.joined(batches, self.index)

        reduced_text = spill.zeros(len(lms_positions), self.index)
        last_rank = 0
        for chunk in spill.chunks(len(order), start=1):
            substring_ids = order[chunk.start - 1 : chunk.stop]
            starts = lms_positions.take(substring_ids)
            lengths = lms_positions.take(substring_ids + 1, mode="clip") - starts + 1
            limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
            ranks = last_rank + np.cumsum(
                _compute_lcp(self.text, starts[:-1], starts[1:], limits) < lengths[1:]
            )
            reduced_text[substring_ids[1:]] = ranks
            last_rank = int(ranks[-1])
        return reduced_text, order, last_rank + 1

    def sorted_valleys(
        self, order: np.ndarray, reduced_lcps: np.ndarray, max_lcp: int
    ) -> Iterator[SuffixTuples]:
        """Yield the LMS suffixes in `order`, converting reduced-text LCPs to lengths in this level's text."""
        yield self.valleys[order[:1]], np.zeros(1, np.int16)
        for chunk in self.spill.chunks(len(order), start=1):
            starts = self.valleys.take(order[chunk.start - 1 : chunk.stop])
            base_lcps = (
                self.valleys.take(order[chunk] + reduced_lcps[chunk]) - starts[1:]
            )
            tail_lcps = _compute_lcp(
                self.text,
                starts[:-1] + base_lcps,
                starts[1:] + base_lcps,
                max_lcp - base_lcps,
            )
            yield starts[1:], np.minimum(base_lcps + tail_lcps, max_lcp)


def sort_suffixes(
    text: np.ndarray, alphabet_size: int, max_lcp: int, spill: SpillConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `text` and each entry's LCP with the previous entry, capped at `max_lcp`.

    All symbols must be less than `alphabet_size`, and `text` must end in a unique sentinel 0.
    """
    if not 0 < max_lcp <= MAX_LCP:
        raise ValueError(
            f"Prefixes can be counted up to a length between 1 and {MAX_LCP}."
        )
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.int16)
    level = _RecursionLevel(text, alphabet_size, spill)
    reduced_text, order, num_ranks = level.name_stretches()
    if num_ranks < len(reduced_text):
        order, reduced_lcps = sort_suffixes(reduced_text, num_ranks, max_lcp, spill)
    else:
        reduced_lcps = spill.zeros(len(reduced_text), np.int16)
    return level.induce(level.sorted_valleys(order, reduced_lcps, max_lcp), max_lcp)
