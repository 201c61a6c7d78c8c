"""Build the suffix array of a collection of short strings, one symbol column at a time.

This follows Bauer, Cox and Rosone (2013) and, for the longest common prefix (LCP) array, Cox,
Garofalo, Rosone and Sciortino (2016). Round j inserts every string's suffix of length j. The
partial Burrows-Wheeler transform (BWT) and its LCP values are stored in a file. Each round reads
that file sequentially and writes the next, keeping only one block and a few integers per string
in memory.

A record is packed as ``lcp << 8 | preceding symbol``. A byte's symbol is its value plus one, which
fits because UTF-8 never uses byte 255. Symbol 0 is the sentinel before the start of a string.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyarrow import fs

from riskloom.llm import arrays

_N_SYMBOLS = 256


class _SuffixColumn(NamedTuple):
    """The suffixes inserted in one round, sorted by target row."""

    rows: np.ndarray
    strings: np.ndarray
    shared_above: np.ndarray
    shared_below: np.ndarray


class RoundFiles:
    """Manage the per-round files of one build in a temporary directory deleted on exit."""

    def __init__(self, parent_uri: str, block_rows: int = 1 << 17):
        self.block_rows = block_rows
        self._system, root = fs.FileSystem.from_uri(parent_uri)
        self._folder = f"{root}/{uuid.uuid4().hex}"
        self._round = 0

    def __enter__(self):
        self._system.create_dir(self._folder)
        self._system.open_output_stream(self._path(0)).close()
        return self

    def __exit__(self, *_):
        self._system.delete_dir(self._folder)

    def _path(self, round_number: int) -> str:
        return f"{self._folder}/round-{round_number}"

    def insert(
        self, column: _SuffixColumn, records: np.ndarray, n_rows: int
    ) -> Iterator[np.ndarray]:
        """Merge a column's records into the next file (``n_rows`` in total) and yield its blocks."""
        with (
            self._system.open_input_stream(self._path(self._round)) as source,
            self._system.open_output_stream(self._path(self._round + 1)) as sink,
        ):
            for offset in range(0, n_rows, self.block_rows):
                block = np.empty(
                    min(self.block_rows, n_rows - offset), dtype=records.dtype
                )
                inserts = slice(
                    *np.searchsorted(column.rows, [offset, offset + len(block)])
                )
                is_existing = np.ones(len(block), dtype=bool)
                is_existing[column.rows[inserts] - offset] = False
                n_existing = len(block) - int(inserts.stop - inserts.start)
                block[is_existing] = np.frombuffer(
                    source.read(n_existing * block.itemsize), block.dtype
                )
                block[column.rows[inserts] - offset] = records[inserts]
                # The row after an inserted row has a new predecessor, so update its LCP.
                predecessors = slice(
                    *np.searchsorted(column.rows, [offset - 1, offset + len(block) - 1])
                )
                next_rows = column.rows[predecessors] + 1 - offset
                block[next_rows] = (
                    column.shared_below[predecessors] << 8 | block[next_rows] & 0xFF
                )
                sink.write(block)
                yield block
        self._system.delete_file(self._path(self._round))
        self._round += 1

    def read(self, record_dtype: np.dtype) -> np.ndarray:
        """Read all records from the latest round's file."""
        with self._system.open_input_stream(self._path(self._round)) as source:
            return np.frombuffer(source.read(), record_dtype)


def suffix_array(
    data: np.ndarray, offsets: np.ndarray, max_lcp: int, files: RoundFiles
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the non-empty suffixes of the strings ``data[offsets[i]:offsets[i + 1]]``.

    Returns each suffix's position in ``data`` and its LCP with the previous suffix, in bytes and
    capped at ``max_lcp``. Ties between equal suffixes are broken by string index.
    """
    lengths = np.diff(offsets)
    n_strings, n_rows = len(lengths), 0
    record_dtype = np.min_scalar_type(max_lcp << 8 | 0xFF)
    initial_lcp = np.zeros(n_strings, dtype=np.int32)
    column = _SuffixColumn(
        np.arange(n_strings), np.arange(n_strings), initial_lcp, initial_lcp
    )
    for suffix_length in range(lengths.max(initial=0) + 1):
        is_active = lengths[column.strings] > suffix_length
        symbols = np.zeros(len(is_active), dtype=np.uint8)
        symbols[is_active] = (
            data[offsets[column.strings[is_active] + 1] - suffix_length - 1] + 1
        )
        n_rows += len(symbols)
        records = (column.shared_above << 8 | symbols).astype(record_dtype)
        lf_mapping, lcp_above, lcp_below = _scan_bwt(
            files.insert(column, records, n_rows), column.rows
        )
        order = np.argsort(symbols, kind="stable")[
            len(symbols) - np.count_nonzero(is_active) :
        ]
        # Every string has a row for its empty suffix, but only finished strings have a sentinel in
        # the BWT, so shift by the number of active strings.
        rows = lf_mapping[order] + len(order)
        lcp_above, lcp_below = (
            np.minimum(lcp[order] + 1, max_lcp) for lcp in (lcp_above, lcp_below)
        )
        column = _SuffixColumn(rows, column.strings[order], lcp_above, lcp_below)
    records = files.read(record_dtype)
    return (
        _positions(records.astype(np.uint8), offsets)[n_strings:],
        records[n_strings:] >> 8,
    )


def _scan_bwt(blocks: Iterable[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the LF mapping and LCP values of the ascending query ``rows`` in one BWT pass.

    Returns, for each row, the index of its symbol among all sorted symbols, and its LCP with the
    nearest rows above and below that have the same symbol, or -1 if there is no such row.
    """
    ranks = np.empty(len(rows), dtype=np.int64)
    row_symbols = np.empty(len(rows), dtype=np.int64)
    # The last element of ``lcp_below`` is a dummy slot for symbols with no pending query.
    lcp_above = np.empty(len(rows), dtype=np.int32)
    lcp_below = np.full(len(rows) + 1, -1, dtype=np.int32)
    # Per-symbol state: count, minimum LCP since its last occurrence, and the pending query index.
    counts = np.zeros(_N_SYMBOLS, dtype=np.int64)
    min_lcp = np.full(_N_SYMBOLS, -1, dtype=np.int32)
    pending = np.full(_N_SYMBOLS, -1)
    alphabet = np.arange(_N_SYMBOLS, dtype=np.uint8)
    offset = 0
    for block in blocks:
        size, symbols = len(block), block.astype(np.uint8)
        padded = np.append(
            block, np.full(2, np.iinfo(block.dtype).max, dtype=block.dtype)
        )
        order = np.argsort(symbols, kind="stable")
        bucket_offsets = np.append(
            np.searchsorted(symbols, alphabet, sorter=order), size
        )

        in_block = slice(*np.searchsorted(rows, [offset, offset + size]))
        local_rows = rows[in_block] - offset
        row_symbols[in_block] = symbol = symbols[local_rows].astype(np.int64)
        is_query = np.zeros(size, dtype=bool)
        sorted_idx = np.empty_like(local_rows)
        is_query[local_rows] = True
        sorted_idx[np.argsort(symbols[local_rows], kind="stable")] = np.flatnonzero(
            is_query.take(order)
        )
        local_rank = sorted_idx - bucket_offsets[symbol]
        ranks[in_block] = counts[symbol] + local_rank

        is_first = local_rank == 0
        is_last = sorted_idx + 1 == bucket_offsets[symbol + 1]
        local_lcp = _range_min_lcp(
            padded, np.where(is_first, -1, order[sorted_idx - 1]), local_rows
        )
        lcp_above[in_block] = np.where(
            is_first, np.minimum(local_lcp, min_lcp[symbol]), local_lcp
        )
        lcp_below[in_block] = np.where(
            is_last,
            -1,
            _range_min_lcp(padded, local_rows, order[sorted_idx + ~is_last]),
        )

        present = np.flatnonzero(np.diff(bucket_offsets))
        first_rows = order[bucket_offsets[present]]
        last_rows = order[bucket_offsets[present + 1] - 1]
        lcp_below[pending[present]] = np.minimum(
            min_lcp[present], _range_min_lcp(padded, -1, first_rows)
        )
        min_lcp = np.minimum(min_lcp, int(block.min()) >> 8)
        min_lcp[present] = _range_min_lcp(padded, last_rows, size)
        pending[present] = -1
        pending[symbol[is_last]] = in_block.start + np.flatnonzero(is_last)
        counts += np.diff(bucket_offsets)
        offset += size
    return (
        arrays.lengths_to_offsets(counts)[row_symbols] + ranks,
        lcp_above,
        lcp_below[:-1],
    )


def _range_min_lcp(records: np.ndarray, start_rows, end_rows) -> np.ndarray:
    """Return the LCP of each pair of rows, as the minimum LCP value over ``(start, end]``."""
    bounds = np.empty(2 * np.broadcast(start_rows, end_rows).size, dtype=np.int64)
    bounds[::2], bounds[1::2] = start_rows + 1, end_rows + 1
    return (np.minimum.reduceat(records, bounds)[::2] >> 8).astype(np.int32)


def _positions(bwt: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Recover each row's suffix position by following the final BWT's LF mapping."""
    lf_mapping = np.empty(len(bwt), dtype=np.int32)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(len(bwt), dtype=np.int32)
    positions = np.empty(len(bwt), dtype=np.int32)
    rows = np.arange(len(offsets) - 1)
    starts = offsets[:-1]
    cursors = offsets[1:]
    while len(rows):
        positions[rows] = cursors
        is_active = cursors > starts
        rows = lf_mapping[rows[is_active]]
        starts = starts[is_active]
        cursors = cursors[is_active] - 1
    return positions
