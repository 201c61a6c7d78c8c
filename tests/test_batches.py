"""Tests for rechunking Arrow batches within a task."""

import pyarrow as pa

from riskloom.functions.batches import iter_chunks


def test_chunks_respect_cell_limit_and_preserve_order():
    values = pa.array(range(64))
    batches = [
        [values[start:end]] for start, end in ((0, 7), (7, 7), (7, 14), (14, 64))
    ]
    chunks = [column for (column,) in iter_chunks(batches, width=500, most_cells=5_000)]
    assert [len(column) for column in chunks] == [10] * 6 + [4]
    assert pa.concat_arrays(chunks) == values
