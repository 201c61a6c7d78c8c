"""Remove all occurrences of long repeated word sequences using a partitioned suffix tree.

The tree is partitioned into subtrees by variable-length prefixes, each just long enough for its
suffixes to fit in memory (Mansour, Allam, Skiadopoulos and Kalnis 2011). The tree is sparse: it
only indexes suffixes that start at a passage's core, and every repeated window contains one such
position. Each internal node is a right-maximal repeat. Extending it left for as long as its leaves
match gives a maximal repeat, which is removed if it is at least one window long.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, xxhash64

from riskloom.llm import arrays
from riskloom.llm.passages import (
    RETAINED_RUNS_SCHEMA,
    WordWindows,
    remove_duplicate_passages,
    build_retained_runs,
    split_skewed_groups,
)


def remove_repeated_windows(
    documents: DataFrame, min_words: int = 35, max_group: int = 10_000
) -> DataFrame:
    """Remove every word covered by a repeated sequence of ``min_words`` consecutive words.

    Words are split on ASCII whitespace and compared without normalization. Repeats within a
    document count, every occurrence is removed, and all are evaluated against the original input.
    Each subtree holds at most about ``max_group`` suffixes; this limit does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (maximal spans of word
    offsets, end exclusive) and ``text``, the retained words joined by single spaces.

    Null or blank text has no words, and text shorter than ``min_words`` keeps all of its words.
    Long texts are searched in full. Each row is a separate document even if its id is null or
    duplicated, so windows in duplicate rows are removed like any other repeat. Other columns are
    ignored, and empty input returns an empty result.
    """
    windows = WordWindows(min_words, core=max(1, 2 * min_words // 5))

    def find_retained_runs(passages_df: DataFrame, limit: int) -> DataFrame:
        prefixed_df = partition_by_prefix(passages_df, windows, limit)
        subtrees_df = prefixed_df.repartition("prefix").sortWithinPartitions("prefix")
        return subtrees_df.mapInArrow(
            partial(_find_unique_windows, windows, max_group), RETAINED_RUNS_SCHEMA
        )

    return remove_duplicate_passages(
        documents, windows, find_retained_runs, max_group
    ).select(
        "doc_id",
        col("n_symbols").alias("n_words"),
        "removed",
        col("kept").cast("string").alias("text"),
    )


def partition_by_prefix(
    passages_df: DataFrame, windows: WordWindows, limit: int
) -> DataFrame:
    """Add a ``prefix`` partition key that identifies each suffix's subtree.

    The prefix starts at one word and doubles in length while more than ``limit`` suffixes share it.
    """

    def with_prefix(n_words: int, df: DataFrame) -> DataFrame:
        length = least(lit(n_words), col("core_length"))
        prefix = windows.cut(col("passage"), col("core_start"), length)
        return df.withColumn("prefix", xxhash64(prefix))

    min_length, *longer_lengths = accumulate(
        arrays.doubling_steps(windows.length), initial=1
    )
    extensions = (partial(with_prefix, n_words) for n_words in longer_lengths)
    return split_skewed_groups(
        with_prefix(min_length, passages_df), "prefix", limit, extensions
    )


class Subtree:
    """A compact trie stored as sorted leaves and the branching depths between adjacent leaves."""

    def __init__(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        # The last column holds a unique sentinel so that each path ends in its own leaf.
        paths = np.full((len(starts), lengths.max() + 1), -1, dtype=np.int32)
        paths[np.arange(paths.shape[1]) < lengths[:, None]] = words[
            arrays.concat_ranges(starts, lengths)
        ]
        paths[:, -1] = np.arange(len(starts))
        self._leaves = np.argsort(
            paths.view(f"V{paths.shape[1] * paths.itemsize}").ravel()
        )
        paths = paths[self._leaves]
        self._branch_depths = np.append(-1, (paths[1:] != paths[:-1]).argmax(axis=1))

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the shallowest node at least ``depth`` words deep on each path."""
        node_ids = np.empty(len(self._leaves), dtype=np.int64)
        node_ids[self._leaves] = np.cumsum(self._branch_depths < depth)
        return node_ids


def _find_unique_windows(
    windows: WordWindows, size: int, batches
) -> Iterator[pa.RecordBatch]:
    for passages in arrays.rebatch_by_key(batches, "prefix", size):
        words, lengths = arrays.split_words(passages["passage"].cast(pa.string()))
        words = words.dictionary_encode().indices.to_numpy()
        n_windows, core_starts, n_copies = (
            passages[name].to_numpy() for name in ("n_windows", "core_start", "copies")
        )
        suffix_starts = arrays.lengths_to_offsets(lengths)[:-1] + core_starts
        forward_trie = Subtree(words, suffix_starts, lengths - core_starts)
        reverse_trie = Subtree(words[::-1], len(words) - suffix_starts, core_starts)

        window_offsets = arrays.lengths_to_offsets(n_windows)
        keep_mask = np.zeros(window_offsets[-1], dtype=bool)
        for extension in range(windows.length - windows.core + 1):
            window_starts = core_starts - extension
            leaves = np.flatnonzero((window_starts >= 0) & (window_starts < n_windows))
            node_ids = forward_trie.nodes_at(windows.length - extension)
            _, group_ids = np.unique_inverse(
                (node_ids << 32 | reverse_trie.nodes_at(extension))[leaves]
            )
            occurrences = np.bincount(group_ids, n_copies[leaves])
            keep_mask[window_offsets[leaves] + window_starts[leaves]] = (
                occurrences[group_ids] == 1
            )
        yield build_retained_runs(passages, keep_mask)
