"""Task-local arrays and a priority queue that spill to disk when large.

Spill files are anonymous temporary files in Spark's local directories. They are private to the task and
removed when it ends, so a retry on another executor does not depend on the previous attempt.
"""

import mmap
import os
import tempfile
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.typing import DTypeLike

UNKNOWN = -1


def _get_spill_dir() -> str | None:
    return next(
        (
            path
            for path in os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
            if os.path.isdir(path)
        ),
        None,
    )


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: arrays larger than `array_bytes` are memory-mapped and processed `chunk` items at a time."""

    array_bytes: int = 2 << 20
    chunk: int = 1 << 15

    def zeros(self, length: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds `array_bytes`."""
        num_bytes = length * np.dtype(dtype).itemsize
        if num_bytes <= self.array_bytes:
            return np.zeros(length, dtype)
        with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
            file.truncate(num_bytes)
            return np.frombuffer(mmap.mmap(file.fileno(), num_bytes), dtype)

    def joined(self, arrays: Iterable[np.ndarray], dtype: DTypeLike) -> np.ndarray:
        """Concatenate `arrays`, spilling to disk if the result exceeds `array_bytes`."""
        with tempfile.SpooledTemporaryFile(
            self.array_bytes, dir=_get_spill_dir()
        ) as file:
            for array in arrays:
                file.write(array.astype(dtype).tobytes())
            num_bytes = file.tell()
            file.flush()
            file.seek(0)
            return np.frombuffer(
                (
                    file.read()
                    if num_bytes <= self.array_bytes
                    else mmap.mmap(file.fileno(), num_bytes)
                ),
                dtype,
            )

    def chunks(self, stop: int, start: int = 0) -> list[slice]:
        """Return slices of at most `chunk` items covering [start, stop)."""
        return [
            slice(offset, min(offset + self.chunk, stop))
            for offset in range(start, stop, self.chunk)
        ]


def get_index_dtype(length: int) -> type:
    """Return an integer dtype wide enough to hold twice `length`."""
    return np.int32 if length < 1 << 30 else np.int64


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by `len(values)`."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


class SuffixQueue:
    """A monotone priority queue of (position, longest common prefix length) tuples, FIFO within each priority.

    The tuple count per priority is known up front, so each priority has a preallocated file segment. Pushes
    append to segments, and pops make one sequential pass over the file. Both operate on batches.
    """

    def __init__(
        self, capacities: np.ndarray, position_dtype: type, spill_config: SpillConfig
    ):
        self._starts = spill_config.zeros(len(capacities), position_dtype)
        self._pushed = spill_config.zeros(len(capacities), position_dtype)
        self.size = 0
        for chunk in spill_config.chunks(len(capacities)):
            ends = self.size + np.cumsum(capacities[chunk])
            self._starts[chunk] = ends - capacities[chunk]
            self.size = int(ends[-1])
        self._positions = spill_config.zeros(self.size, position_dtype)
        self._prefixes = spill_config.zeros(self.size + 1, np.int16)
        self._arrived = spill_config.zeros(self.size + 1, bool)
        self._most_at_once = spill_config.chunk
        self.popped = 0

    def push(
        self, priorities: np.ndarray, positions: np.ndarray, lcps: np.ndarray | None
    ) -> None:
        """Enqueue tuples, which must be sorted by priority. The first tuple of each priority gets an `UNKNOWN` LCP."""
        run_offsets = get_run_offsets(priorities)
        run_starts = run_offsets[:-1]
        run_lengths = run_offsets[1:] - run_offsets[:-1]
        unique_priorities = priorities[run_starts]
        segment_starts = self._starts[unique_priorities]
        pushed_counts = self._pushed[unique_priorities]
        slots = (segment_starts + pushed_counts - run_starts).repeat(
            run_lengths
        ) + np.arange(len(priorities))
        self._pushed[unique_priorities] = pushed_counts + run_lengths
        self._positions[slots] = positions
        self._arrived[slots] = True
        if lcps is not None:
            self._prefixes[slots] = lcps
            self._prefixes[segment_starts[pushed_counts == 0]] = UNKNOWN

    def is_stalled(self) -> bool:
        """Return True if the next tuple has not been pushed yet."""
        return not self._arrived[self.popped]

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Dequeue the next batch, stopping at the first unfilled slot. Returns views, so LCP updates persist."""
        if self.is_stalled():
            raise IndexError("The next tuple has not been pushed.")
        is_ready = self._arrived[self.popped : self.popped + self._most_at_once]
        batch_slice = slice(
            self.popped, self.popped + (int(is_ready.argmin()) or len(is_ready))
        )
        self.popped = batch_slice.stop
        return self._positions[batch_slice], self._prefixes[batch_slice]

    def backwards(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all tuples in reverse pop order, with each LCP relative to the preceding tuple in that order."""
        return self._positions[::-1], self._prefixes[:0:-1]
