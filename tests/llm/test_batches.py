"""Test rebatching by size and by group across different input batch sizes."""

import numpy as np
import pyarrow as pa
import pytest

from bannerlake.llm.batches import (
    rebatch_by_size,
    get_bytes_and_offsets,
    to_padded_matrix,
    rebatch_by_group,
)


@pytest.mark.parametrize("arriving", [1, 2, 100])
def test_rebatch_by_size_respects_limit_except_for_oversized_rows(arriving):
    table = pa.table({"text": ["ab", None, "cd", "e", "far too long", "", "fg"]})
    batches = [
        batch["text"].to_pylist()
        for batch in rebatch_by_size(table.to_batches(arriving), "text", 4)
    ]
    assert batches == [["ab", None, "cd"], ["e"], ["far too long"], ["", "fg"]]


@pytest.mark.parametrize("arriving", [1, 4, 100])
def test_rebatch_by_group_never_splits_groups(arriving):
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4]
    batches = [
        batch["key"].to_pylist()
        for batch in rebatch_by_group(
            pa.table({"key": keys}).to_batches(arriving), ["key"], 2
        )
    ]
    assert sum(batches, []) == keys and len(batches) > 1
    assert sum(len(set(batch)) for batch in batches) == len(set(keys))


def test_numpy_conversions_handle_sliced_arrays():
    data, offsets = get_bytes_and_offsets(pa.array(["skipped", "é", None, "xy"])[1:])
    assert (data.tobytes(), offsets.tolist()) == ("éxy".encode(), [0, 2, 2, 4])
    assert to_padded_matrix(
        pa.array([[9], [1, 2], [], [3]])[1:], 3, np.int64
    ).tolist() == [[1, 2, 0], [0, 0, 0], [3, 0, 0]]
