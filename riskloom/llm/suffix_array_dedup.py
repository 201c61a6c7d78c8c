"""Deduplicate long byte substrings with suffix arrays, keeping the first occurrence."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom import files
from riskloom.llm import arrays
from riskloom.llm.collection_bwt import RoundFiles, suffix_array
from riskloom.llm.passages import (
    RETAINED_RUNS_SCHEMA,
    ByteWindows,
    remove_duplicate_passages,
    build_retained_runs,
)
from riskloom.runtime import scratch_path

_BYTES_PER_COLLECTION = 1 << 20


def remove_later_occurrences(
    documents: DataFrame,
    min_bytes: int = 100,
    max_group: int = 20_000,
    work_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches may overlap but never
    cross document boundaries, and are all evaluated against the original input.

    Candidate passages are shuffled into collections, with at most about ``max_group`` passages
    sharing a core substring. Each collection's Burrows-Wheeler transform and longest common prefix
    (LCP) array are built column by column using sequential files under ``work_dir``, which defaults
    to the shared scratch directory. Suffixes with an LCP of ``min_bytes`` are duplicate windows,
    and only the earliest is retained.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans of byte
    offsets, end exclusive) and ``kept``, which is binary because a span may split a character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Long texts are
    searched in full. Null ids sort last, and ties on id are broken by text hash. Rows with the same
    id and text do not precede each other and get the same result. Other columns are ignored, and
    empty input returns an empty result.
    """
    spark = documents.sparkSession
    folder = files.qualify_path(spark, work_dir or scratch_path(spark, "transforms"))

    def find_retained_runs(passages_df: DataFrame, _limit: int) -> DataFrame:
        collections_df = passages_df.repartition("core_hash").sortWithinPartitions(
            "core_hash"
        )
        return collections_df.mapInArrow(
            partial(_find_first_occurrences, min_bytes, folder), RETAINED_RUNS_SCHEMA
        )

    windows = ByteWindows(min_bytes, core=max(1, 2 * min_bytes // 5))
    deduplicated_df = remove_duplicate_passages(
        documents, windows, find_retained_runs, max_group
    )
    return deduplicated_df.withColumnRenamed("n_symbols", "n_bytes")


def _find_first_occurrences(
    length: int, folder: str, batches
) -> Iterator[pa.RecordBatch]:
    for passages in arrays.rebatch_by_key(
        batches, "core_hash", _BYTES_PER_COLLECTION // length
    ):
        # After identical passages are merged, a core hash may have only one passage left.
        _, group_sizes = arrays.find_runs(passages["core_hash"].to_numpy())
        shares_core = np.repeat(group_sizes > 1, group_sizes)
        keep_mask = np.repeat(~shares_core, passages["n_windows"].to_numpy())
        if shares_core.any():
            keep_mask[~keep_mask] = _is_first_occurrence(
                passages.filter(shares_core), length, folder
            )
        yield build_retained_runs(passages, keep_mask)


def _is_first_occurrence(
    passages: pa.RecordBatch, length: int, folder: str
) -> np.ndarray:
    """Return a mask of the collection's windows that have no earlier duplicate in the corpus."""
    data, offsets = arrays.raw_bytes(passages["passage"])
    with RoundFiles(folder) as round_files:
        positions, lcp = suffix_array(data, offsets, length, round_files)

    n_windows = passages["n_windows"].to_numpy()
    window_starts = arrays.concat_ranges(offsets[:-1], n_windows)
    window_by_offset = np.full(len(data), -1, dtype=np.int32)
    window_by_offset[window_starts] = np.arange(len(window_starts))
    is_window = window_by_offset[positions] >= 0
    window_ids = window_by_offset[positions[is_window]]
    group_starts = np.flatnonzero(lcp[is_window] < length)

    sort_keys = arrays.concat_ranges(
        _corpus_sort_keys(passages["earliest"]), n_windows
    )[window_ids]
    min_keys = np.repeat(
        np.minimum.reduceat(sort_keys, group_starts),
        np.diff(group_starts, append=len(sort_keys)),
    )
    is_earliest = np.empty(len(window_ids), dtype=bool)
    is_earliest[window_ids] = sort_keys == min_keys
    return is_earliest


def _corpus_sort_keys(locations: pa.StructArray) -> np.ndarray:
    """Return integer sort keys that order locations by document, then by byte offset."""
    doc_ids, digests = (field.to_numpy() for field in locations.field("key").flatten())
    order = np.lexsort([digests, doc_ids])
    doc_ranks = np.empty(len(order), dtype=np.int64)
    doc_ranks[order] = np.cumsum(arrays.changes(doc_ids[order], digests[order]))
    return doc_ranks << 32 | locations.field("start").to_numpy()
