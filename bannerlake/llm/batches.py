"""Executor-side helpers for converting Arrow columns to NumPy and rebatching rows to a bounded size."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]
ArrowColumn = pa.Array | pa.ChunkedArray


def _combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def numbers(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array. The column must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column, treating nulls as empty."""
    column = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_byte_strings(column: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a string or binary column as bytes, treating nulls as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.large_binary()))


def to_padded_matrix(column: ArrowColumn, width: int, dtype: type) -> np.ndarray:
    """Convert a numeric list column to a matrix with one row per list, zero-padded to `width`."""
    column = _combine_chunks(column)
    matrix = np.zeros((len(column), width), dtype)
    matrix[np.arange(width) < numbers(pc.list_value_length(column))[:, None]] = numbers(
        column.flatten()
    )
    return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [_combine_chunks(column) for column in table.columns], table.column_names
    )


def _append_batch(remainder: pa.Table | None, batch: pa.RecordBatch) -> pa.Table:
    return pa.Table.from_batches(
        [*(remainder.to_batches() if remainder else []), batch]
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Rebatch rows to at most `max_bytes` of `column` per batch. An oversized row gets its own batch.

    Output boundaries depend only on the rows, not on the input batch boundaries.
    """
    remainder = None
    for batch in batches:
        table = _append_batch(remainder, batch)
        offsets = lengths_to_offsets(
            numbers(pc.binary_length(table[column]).fill_null(0))
        )
        start = 0
        while (
            stop := max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
        ) < len(table):
            yield _to_record_batch(table[start:stop])
            start = stop
        remainder = table[start:]
    if remainder:
        yield _to_record_batch(remainder)


def get_group_offsets(
    batch: pa.Table | pa.RecordBatch, key: Sequence[str]
) -> np.ndarray:
    """Return the start offset of each run of rows with the same numeric `key`, followed by the row count."""
    key_columns = [numbers(batch[name]) for name in key]
    key_changed = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in key_columns]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], target_rows: int
) -> Batches:
    """Rebatch rows sorted by `key` without splitting groups. Batches exceed `target_rows` by at most one group."""
    remainder = None
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            table = _append_batch(remainder, batch[start : start + target_rows])
            last_group_start = get_group_offsets(table, key)[-2]
            if last_group_start:
                yield _to_record_batch(table[:last_group_start])
            remainder = table[last_group_start:]
    if remainder:
        yield _to_record_batch(remainder)
