"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document. Each row is a *segment*: a group of whole documents, their
terms, and each term's sorted positions. Frequent terms are therefore spread across all segments,
and neither indexing nor searching needs a shuffle.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, pmod, xxhash64

from riskloom.llm import arrays
from riskloom.llm.corpus import (
    KEY_TYPE,
    select_keyed_texts,
    materialize,
    sanitize_text,
    total_bytes,
)

_INDEX_SCHEMA = (
    f"documents array<struct<key: {KEY_TYPE}, doc_id: bigint, n_words: bigint>>, "
    "terms string, frequencies binary, postings binary"
)
_MATCH_SCHEMA = (
    f"key {KEY_TYPE}, doc_id bigint, item_id string, start bigint, end bigint"
)
_WORD_BYTES = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()
_CANDIDATE_BATCH_SIZE = 1 << 20
_SENTINEL_POSITION = 1 << 31


def build_index(documents: DataFrame, segment_bytes: int = 2 << 20) -> DataFrame:
    """Build segments of about ``segment_bytes`` of text. Materialize them for repeated searches."""
    return select_keyed_texts(documents).mapInArrow(
        partial(_build_segments, segment_bytes), _INDEX_SCHEMA
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``n_words`` for every indexed row."""
    return index.select(inline("documents"))


def search(
    index: DataFrame,
    items: DataFrame,
    window: int | None = None,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Search the index for the ``text`` of each ``item_id``.

    Each ``window``-word n-gram of an item is a phrase query. If the item is shorter, or ``window``
    is None, the whole item is one phrase. A match has the phrase's words in order, with at most
    ``slop`` extra words in total. Items are sent to the executors in blocks of about ``block_bytes``.

    Returns ``key``, ``doc_id``, ``item_id`` (cast to string, empty if null) and the word offsets
    ``start`` and ``end`` (exclusive). Overlapping matches of the same item are merged.
    """
    if slop < 0 or (window is not None and window < 1):
        raise ValueError("a window must hold a word, and slop cannot be negative")
    items = items.select(
        sanitize_text("item_id").alias("item_id"), sanitize_text().alias("text")
    ).distinct()
    n_blocks = total_bytes(items) // block_bytes + 1
    results = []
    for block_idx in range(n_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), n_blocks) == block_idx
        ).toArrow()
        matches = index.mapInArrow(
            partial(_search_segments, block, window, slop), _MATCH_SCHEMA
        )
        results.append(materialize(matches, "matches"))
    return reduce(DataFrame.union, results)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words, counts = arrays.split_words(arrays.translate(texts, _WORD_BYTES))
    return words.dictionary_encode(), counts


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Encode 32-bit integers grouped by byte position (byte stream split) to improve compression."""
    return values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(data: pa.BinaryScalar) -> np.ndarray:
    planes = np.frombuffer(data.as_py(), np.uint8).reshape(4, -1)
    return np.column_stack(planes).view("<i4").ravel()


def _build_segments(segment_bytes: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, segment_bytes):
        words, n_words = _words(batch["text"])
        term_ids = words.indices.to_numpy().astype(np.int64)
        positions = np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
        documents = batch.drop_columns("text").append_column(
            "n_words", pa.array(n_words)
        )
        vocabulary = arrays.list_column(words.dictionary, [len(words.dictionary)])
        yield pa.record_batch(
            {
                "documents": arrays.list_column(
                    documents.to_struct_array(), [len(documents)]
                ),
                "terms": pc.binary_join(vocabulary, " "),
                "frequencies": [_to_byte_planes(np.bincount(term_ids))],
                "postings": [_to_byte_planes(np.diff(positions, prepend=0))],
            }
        )


class _Segment:
    """The postings of one segment. Positions are relative to the segment, not to each document."""

    def __init__(self, row: pa.RecordBatch):
        self.documents = row["documents"].flatten()
        self.document_bounds = arrays.lengths_to_offsets(
            self.documents.field("n_words").to_numpy()
        )
        self.terms, _ = arrays.split_words(row["terms"])
        self._frequencies = _from_byte_planes(row["frequencies"][0])
        self._bounds = arrays.lengths_to_offsets(self._frequencies)
        self._positions = np.cumsum(_from_byte_planes(row["postings"][0]))
        postings = arrays.segment_ids(self._frequencies) << 32 | self._positions
        self._postings = np.append(postings, np.iinfo(np.int64).max)

    def _next_position(self, term_ids: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``start``, or ``_SENTINEL_POSITION``."""
        postings = self._postings[
            np.searchsorted(self._postings, term_ids << 32 | np.maximum(start, 0))
        ]
        return np.minimum(postings - (term_ids << 32), _SENTINEL_POSITION)

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches (phrase index, start, end) for ``phrases``, rows of term ids."""
        by_frequency = np.argsort(self._frequencies[phrases], axis=1)
        rarest_terms = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
        counts = self._frequencies[rarest_terms]
        for batch in arrays.slice_by_budget(
            counts, _CANDIDATE_BATCH_SIZE // (slop + 1) + 1
        ):
            phrase_idx = batch.start + arrays.segment_ids(counts[batch])
            start = self._positions[
                arrays.concat_ranges(self._bounds[rarest_terms[batch]], counts[batch])
            ]
            start = start - by_frequency[phrase_idx, 0]
            for rank in range(1, phrases.shape[1]):
                offset = by_frequency[phrase_idx, rank]
                next_pos = self._next_position(
                    phrases[phrase_idx, offset], start + offset - slop
                )
                within_slop = next_pos <= start + offset + slop
                phrase_idx = phrase_idx[within_slop]
                start = start[within_slop]
            yield self._in_order(phrases, phrase_idx, start, slop)

    def _in_order(
        self, phrases: np.ndarray, phrase_idx: np.ndarray, start: np.ndarray, slop: int
    ):
        """Keep the candidates whose terms occur in order, within ``slop`` and in one document."""
        start = (start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        has_first_term = self._next_position(phrases[phrase_idx, 0], start) == start
        phrase_idx = phrase_idx[has_first_term]
        start = start[has_first_term]
        end = start + 1
        for offset in range(1, phrases.shape[1]):
            end = self._next_position(phrases[phrase_idx, offset], end) + 1
        doc_end = self.document_bounds[
            np.searchsorted(self.document_bounds, start, side="right")
        ]
        in_bounds = end <= np.minimum(start + phrases.shape[1] + slop, doc_end)
        return phrase_idx[in_bounds], start[in_bounds], end[in_bounds]


def _search_segments(items: pa.Table, window: int | None, slop: int, batches):
    words, n_words = _words(items["text"].combine_chunks())
    window_sizes = np.minimum(n_words, window or n_words)
    n_phrases = np.where(n_words > 0, n_words - window_sizes + 1, 0)
    item_idx = arrays.segment_ids(n_phrases)
    phrase_starts = arrays.concat_ranges(
        arrays.lengths_to_offsets(n_words)[:-1], n_phrases
    )
    item_ids = items["item_id"].combine_chunks()
    phrase_lengths = window_sizes[item_idx]

    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        segment = _Segment(row)
        term_ids = pc.index_in(words.dictionary, segment.terms).fill_null(-1)
        term_ids = term_ids.take(words.indices).to_numpy().astype(np.int64)
        n_missing = arrays.lengths_to_offsets(term_ids < 0)
        has_all_terms = (
            n_missing[phrase_starts + phrase_lengths] == n_missing[phrase_starts]
        )
        spans = np.empty((2, 0), dtype=np.int64)
        for length in np.unique(phrase_lengths[has_all_terms]):
            candidates = np.flatnonzero(has_all_terms & (phrase_lengths == length))
            phrases = term_ids[phrase_starts[candidates, None] + np.arange(length)]
            for phrase_idx, start, end in segment.matches(phrases, slop):
                spans = _merge_spans(
                    np.hstack(
                        [spans, item_idx[candidates[phrase_idx]] << 32 | [start, end]]
                    )
                )
        start, end = spans & 0xFFFFFFFF
        doc_idx = np.searchsorted(segment.document_bounds, start, side="right") - 1
        yield pa.record_batch(
            {
                "key": segment.documents.field("key").take(doc_idx),
                "doc_id": segment.documents.field("doc_id").take(doc_idx),
                "item_id": item_ids.take(spans[0] >> 32),
                "start": start - segment.document_bounds[doc_idx],
                "end": end - segment.document_bounds[doc_idx],
            }
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as a row of starts and a row of ends."""
    starts, ends = np.sort(spans, axis=1)
    starts_new_span = np.ones(len(starts), dtype=bool)
    starts_new_span[1:] = starts[1:] >= ends[:-1]
    return np.stack([starts[starts_new_span], ends[np.roll(starts_new_span, -1)]])
