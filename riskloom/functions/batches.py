"""Conversions between Arrow batches and NumPy arrays inside a Spark task."""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough to amortize the overhead per tree node, small enough to fit in task memory.
_CELLS_PER_CHUNK = 4_000_000
_MIN_WIDTH = 32


def iter_chunks(
    batches: Iterable[Sequence[pa.Array]],
    width: int,
    most_cells: int = _CELLS_PER_CHUNK,
) -> Iterator[list[pa.Array]]:
    """Rebatch columns into chunks of at most ``most_cells`` values, at ``width`` values per row."""
    chunk_size = max(1, most_cells // max(width, _MIN_WIDTH))
    buffer, capacity = [], chunk_size
    for batch in batches:
        while len(batch[0]):
            buffer.append([column[:capacity] for column in batch])
            batch, capacity = [column[capacity:] for column in batch], capacity - len(
                buffer[-1][0]
            )
            if not capacity:
                yield _drain_batches(buffer)
                capacity = chunk_size
    if buffer:
        yield _drain_batches(buffer)


def _drain_batches(buffer: list[Sequence[pa.Array]]) -> list[pa.Array]:
    """Concatenate the batches and clear the buffer to avoid holding a chunk in memory twice."""
    chunk = [pa.concat_arrays(parts) for parts in zip(*buffer)]
    buffer.clear()
    return chunk


def to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert equal-length lists of doubles to matrix rows, mapping null to NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), width)


def split_by_feature(
    matrix: np.ndarray, features: Sequence[str]
) -> dict[str, np.ndarray]:
    """Split a matrix into contiguous column arrays keyed by feature name."""
    return dict(zip(features, np.ascontiguousarray(matrix.T)))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_vectors(matrix: np.ndarray) -> pa.StructArray:
    """Convert matrix rows to dense vectors with MLlib's ``VectorUDT.sqlType()`` schema."""
    n_rows = len(matrix)
    fields = {
        "type": np.ones(n_rows, np.int8),
        "size": pa.nulls(n_rows, pa.int32()),
        "indices": pa.nulls(n_rows, pa.list_(pa.int32())),
        "values": to_lists(matrix),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
