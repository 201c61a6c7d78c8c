"""NumPy and Arrow building blocks for work inside a task: ragged ranges, words and hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_ROW_OVERHEAD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, and where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive ranges, the number of its range."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first does."""
    differs = np.zeros(len(columns[0]), dtype=bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each cost at most ``budget`` plus their last element."""
    starts, _ = find_runs(lengths_to_offsets(costs)[:-1] // budget)
    return (slice(*edges) for edges in pairwise([*starts.tolist(), len(costs)]))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    budget: int = 1 << 20,
    columns: Iterable[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Cut batches into whole rows of about ``budget`` bytes, which bounds a task's memory."""
    for batch in batches:
        sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in columns)
        for portion in slice_by_budget(sizes + _ROW_OVERHEAD, budget):
            yield batch[portion]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches sorted by ``key`` into about ``size`` rows each, without splitting a key."""
    waiting = []
    for batch in batches:
        rows = pa.concat_batches([*waiting, batch])
        starts, lengths = find_runs(rows[key].to_numpy())
        cuts = [
            int(starts[portion.start]) for portion in slice_by_budget(lengths, size)
        ]
        yield from (rows[start:end] for start, end in pairwise(cuts))
        waiting = [rows[cut:] for cut in cuts[-1:]]
    yield from waiting


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column without nulls, and each value's bounds in them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The ranges of a NumPy array as binary values."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive ranges of values as lists."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Replace every byte of the texts by its entry in ``table``, which must keep UTF-8 valid."""
    data, bounds = raw_bytes(texts)
    replaced = np.frombuffer(data.tobytes().translate(table), np.uint8)
    return binary_column(replaced, bounds).view(pa.string())


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words between ASCII white space, and how many each text has."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def read_uint64_at(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Up to eight bytes from each start, as one integer."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return (
        np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[counts]
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each non-empty word, taken eight bytes at a time."""
    data, bounds = raw_bytes(words)
    lengths = np.diff(bounds)
    n_lanes = (lengths + 7) >> 3
    word = segment_ids(n_lanes)
    skipped = 8 * concat_ranges(0, n_lanes)
    remaining = lengths[word] - skipped
    lanes = read_uint64_at(data, bounds[word] + skipped, np.minimum(remaining, 8))
    lanes += remaining.view(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(lanes), lengths_to_offsets(n_lanes)[:-1])


def doubling_steps(width: int) -> Iterator[int]:
    """The shifts by which a result over single elements widens to one over ``width`` of them."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols."""
    steps = list(doubling_steps(width))
    factors = mix64(np.arange(1, len(steps) + 1, dtype=np.uint64)) | 1
    hashes = symbols.astype(np.uint64)
    for step, factor in zip(steps, factors):
        hashes = hashes[:-step] * factor + hashes[step:]
    return mix64(hashes)
