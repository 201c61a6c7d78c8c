"""Co-locate passages that may contain duplicate windows, for deduplication by an exact index.

A corpus-wide index does not fit in one task, and shuffling every window would multiply the data by
the window length. Instead, each window is keyed by its *core*: the short substring with the smallest
hash (winnowing; Schleimer, Wilkerson and Aiken 2003). Equal windows have the same core at the same
offset. Adjacent windows usually share a core, and are shuffled together as one *passage*.

A passage whose core is unique cannot contain a duplicate and is not shuffled. Hashes are used only
to partition the rest: window equality is checked on the text itself.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from riskloom.llm import arrays
from riskloom.llm.corpus import (
    KEY_TYPE,
    select_keyed_texts,
    shuffle_partitions,
    materialize,
    stored_for_now,
    total_bytes,
)

# Runs of consecutive windows, each with its document key.
RETAINED_RUNS_SCHEMA = f"key {KEY_TYPE}, run bigint"

_TILE_SIZE = 1 << 16
_CORES_PER_FLUSH = 1 << 19
_TEXT_BYTES_PER_BUCKET = 24 << 20
_MIN_GROUP_LIMIT = 128
_MAX_WINDOW_LENGTH = (1 << 15) - 1


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` symbols, with cores of ``core`` symbols."""

    length: int
    core: int

    def __post_init__(self):
        if not 1 <= self.core <= self.length <= _MAX_WINDOW_LENGTH:
            raise ValueError(
                f"a window must hold its core, and 1 to {_MAX_WINDOW_LENGTH} symbols"
            )


class ByteWindows(Windows):
    """Windows over UTF-8 bytes."""

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return arrays.raw_bytes(texts)

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, symbols: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
        return b"".join([symbols[start:end] for start, end in spans])

    def cut(self, passage: Column, start: Column, length: Column) -> Column:
        return substring(passage, start + 1, length)


class WordWindows(Windows):
    """Windows over words split on ASCII whitespace, which is normalized to a single space."""

    def symbols(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, counts = arrays.split_words(texts)
        return arrays.hash_words(words), arrays.lengths_to_offsets(counts)

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, symbols: list[bytes], spans: Iterable[tuple[int, int]]) -> bytes:
        return b" ".join(
            [b" ".join(symbols[start:end]) for start, end in spans if start < end]
        )

    def cut(self, passage: Column, start: Column, length: Column) -> Column:
        words = F.split(passage.cast("string"), " ")
        return array_join(F.slice(words, start + 1, length), " ").cast("binary")


def remove_duplicate_passages(
    documents: DataFrame,
    windows: ByteWindows | WordWindows,
    find_retained_runs: Callable[[DataFrame, int], DataFrame],
    max_group: int,
) -> DataFrame:
    """Remove from the documents the windows that an index identifies as duplicates.

    ``find_retained_runs(passages, limit)`` implements the index. It receives the distinct passages,
    at most about ``limit`` per core: the ``passage``, its ``n_windows``, ``core_start``,
    ``core_length`` and ``core_hash``, its number of ``copies``, and the ``key`` and ``start`` of the
    ``earliest``. It uses :func:`build_retained_runs` to return the windows to retain from that
    earliest copy. All other copies are duplicates.

    Returns one row per input row: ``doc_id``, ``n_symbols``, the ``removed`` spans and ``kept``.
    """
    if max_group < 1:
        raise ValueError("max_group must be positive")
    texts = select_keyed_texts(documents)
    candidates = _find_candidate_runs(texts, windows)
    extracted = texts.join(candidates, "key").mapInArrow(
        partial(_extract_passages, windows),
        "passage binary, n_windows int, core_start int, copies bigint, "
        f"earliest struct<key: {KEY_TYPE}, start: bigint>",
    )
    extracted = extracted.withColumn("core_length", lit(windows.core))
    passages = materialize(_merge_duplicate_passages(windows, extracted), "passages")

    skew_threshold = 2 * passages.count() // shuffle_partitions(documents.sparkSession)
    limit = min(max_group, max(skew_threshold, _MIN_GROUP_LIMIT))
    passages = split_skewed_groups(
        passages, "core_hash", limit, repeat(partial(_widen_cores, windows))
    )

    retained = (
        find_retained_runs(passages, limit)
        .groupBy("key")
        .agg(collect_list("run").alias("spared"))
    )
    runs_by_doc = materialize(candidates.join(retained, "key", "left"), "verdicts")
    return texts.join(runs_by_doc, "key", "left").mapInArrow(
        partial(_apply_removals, windows),
        "doc_id bigint, n_symbols bigint, removed array<struct<start: bigint, end: bigint>>, "
        "kept binary",
    )


def split_skewed_groups(
    df: DataFrame,
    key: str,
    limit: int,
    refinements: Iterable[Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Apply successive refinements to ``key`` groups of over ``limit`` rows, until none remain."""
    unskewed_dfs = []
    for refine in refinements:
        counts = df.groupBy(key).count()
        skewed_keys = materialize(
            counts.filter(col("count") > limit).select(key), "crowded"
        )
        if skewed_keys.isEmpty():
            break
        unskewed_dfs.append(df.join(skewed_keys, key, "left_anti"))
        df = materialize(refine(df.join(skewed_keys, key, "left_semi")), "refined")
    return reduce(DataFrame.unionByName, unskewed_dfs, df)


def build_retained_runs(
    passages: pa.RecordBatch, keep_mask: np.ndarray
) -> pa.RecordBatch:
    """Build ``RETAINED_RUNS_SCHEMA`` rows from a mask over every window of every passage."""
    n_windows = passages["n_windows"].to_numpy()
    passage_idx = arrays.segment_ids(n_windows)
    run_starts, lengths = arrays.find_runs(passage_idx, keep_mask)
    run_starts, lengths = (
        run_starts[keep_mask[run_starts]],
        lengths[keep_mask[run_starts]],
    )
    earliest = passages["earliest"].take(passage_idx[run_starts])
    starts = (
        earliest.field("start").to_numpy()
        + arrays.concat_ranges(0, n_windows)[run_starts]
    )
    return pa.record_batch(
        {"key": earliest.field("key"), "run": _pack_run(starts, lengths, 0)}
    )


def _pack_run(start, n_windows, core_start):
    """Bit-pack a run of windows into one integer."""
    return start << 32 | n_windows << 16 | core_start


def _unpack_run(run):
    return run >> 32, run >> 16 & 0xFFFF, run & 0xFFFF


def _find_candidate_runs(texts: DataFrame, windows: Windows) -> DataFrame:
    """Find, per document ``key``, the runs of windows whose core is duplicated in the corpus."""
    n_tasks = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(n_tasks, total_bytes(texts) // _TEXT_BYTES_PER_BUCKET)
    assign_buckets = partial(_partition_cores, windows, n_buckets)
    bucketed = texts.select("key", "text").mapInArrow(
        assign_buckets, "bucket int, cores binary"
    )
    # Bucket assignment can depend on row order, so a retried task must not recompute it.
    with stored_for_now(bucketed, "cores") as blocks:
        buckets = blocks.repartitionById(n_buckets, "bucket")
        runs = buckets.mapInArrow(_find_duplicate_cores, RETAINED_RUNS_SCHEMA)
        return materialize(
            runs.groupBy("key").agg(collect_set("run").alias("suspect")), "suspects"
        )


def _select_cores(windows: Windows, chunk: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield matrices with a column per run of windows: core hash, both key fields and packed run."""
    symbols, offsets = windows.symbols(chunk["text"])
    ids, digests = (field.to_numpy() for field in chunk["key"].flatten())
    for tile_start in range(0, len(symbols) - windows.length + 1, _TILE_SIZE):
        tile = symbols[tile_start : tile_start + _TILE_SIZE + windows.length - 1]
        hashes = arrays.hash_ngrams(tile, windows.core)
        # Store the position in the low bits so that ties resolve to the leftmost hash.
        minimizers = hashes >> 20 << 20 | np.arange(len(hashes), dtype=np.uint64)
        for step in arrays.doubling_steps(windows.length - windows.core + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts, lengths = arrays.find_runs(minimizers)
        core_pos = (minimizers[starts] & 0xFFFFF).astype(np.int64)
        doc_idx = np.searchsorted(offsets, tile_start + core_pos, side="right") - 1
        ends = np.minimum(
            tile_start + starts + lengths, offsets[doc_idx + 1] - windows.length + 1
        )
        starts = np.maximum(tile_start + starts, offsets[doc_idx])
        runs = _pack_run(
            starts - offsets[doc_idx], ends - starts, tile_start + core_pos - starts
        )
        cores = np.stack(
            [hashes[core_pos].view(np.int64), ids[doc_idx], digests[doc_idx], runs]
        )
        yield cores[:, starts < ends]


def _partition_cores(
    windows: Windows, n_buckets: int, batches
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for chunk in arrays.rebatch_by_bytes(batches):
        for cores in _select_cores(windows, chunk):
            buffer.append(cores)
            n_buffered += cores.shape[1]
            if n_buffered >= _CORES_PER_FLUSH:
                yield _group_by_bucket(np.hstack(buffer), n_buckets)
                buffer, n_buffered = [], 0
    if n_buffered:
        yield _group_by_bucket(np.hstack(buffer), n_buckets)


def _group_by_bucket(cores: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Group cores into one block per bucket, adding a fifth row that flags known duplicates.

    Only the first occurrence of a core is hash-partitioned. The rest are already known to be
    duplicates and are spread evenly, so a very frequent core does not skew any bucket.
    """
    hashes, first_idx, inverse, counts = np.unique_all(cores[0])
    buckets = np.arange(cores.shape[1]) * n_buckets // cores.shape[1]
    buckets[first_idx] = hashes % n_buckets
    order = np.argsort(buckets, kind="stable")
    flagged = np.vstack([cores, counts[inverse] > 1])[:, order]
    starts, _ = arrays.find_runs(buckets[order])
    blocks = [block.tobytes() for block in np.hsplit(flagged, starts[1:])]
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int32), "cores": blocks}
    )


def _find_duplicate_cores(batches) -> Iterator[pa.RecordBatch]:
    blocks = [
        np.frombuffer(block.as_buffer(), np.int64).reshape(5, -1)
        for batch in batches
        for block in batch["cores"]
    ]
    if blocks:
        hashes, ids, digests, runs, duplicate_flags = np.hstack(blocks)
        _, _, inverse, counts = np.unique_all(hashes)
        is_duplicate = (counts[inverse] > 1) | (duplicate_flags > 0)
        key = pa.StructArray.from_arrays(
            [ids[is_duplicate], digests[is_duplicate]], ["id", "digest"]
        )
        yield pa.record_batch({"key": key, "run": runs[is_duplicate]})


def _extract_passages(windows: Windows, batches) -> Iterator[pa.RecordBatch]:
    """Extract the text of the candidate runs, pre-aggregating duplicates within each document."""
    for chunk in arrays.rebatch_by_bytes(batches):
        texts, metadata = [], []
        rows = zip(chunk["text"].cast(pa.binary()).to_pylist(), chunk["suspect"])
        for row_idx, (text, candidates) in enumerate(rows):
            symbols, seen = windows.split(text), {}
            for run in np.sort(candidates.values).tolist():
                start, n_windows, core_start = _unpack_run(run)
                passage = windows.join(
                    symbols, [(start, start + n_windows + windows.length - 1)]
                )
                seen.setdefault(passage, [row_idx, start, n_windows, core_start, 0])[
                    -1
                ] += 1
            texts += seen.keys()
            metadata += seen.values()
        row_idx, start, n_windows, core_start, copies = np.array(metadata).T
        earliest = pa.StructArray.from_arrays(
            [chunk["key"].take(row_idx), start], ["key", "start"]
        )
        yield pa.record_batch(
            {
                "passage": texts,
                "n_windows": n_windows.astype(np.int32),
                "core_start": core_start.astype(np.int32),
                "copies": copies,
                "earliest": earliest,
            }
        )


def _merge_duplicate_passages(windows: Windows, passages: DataFrame) -> DataFrame:
    core = windows.cut(col("passage"), col("core_start"), col("core_length"))
    return (
        passages.groupBy("passage", "n_windows", "core_start", "core_length")
        .agg(F.sum("copies").alias("copies"), F.min("earliest").alias("earliest"))
        .withColumn("core_hash", xxhash64(core))
    )


def _widen_cores(windows: Windows, passages: DataFrame) -> DataFrame:
    """Split each passage in two, extending one half's core left and the other's right.

    A window's half depends only on its core's offset, so equal windows stay in the same group.
    In the worst case the core grows to the whole window, and then has a single distinct passage.
    """
    n_windows, core_start, core_length = map(
        col, ("n_windows", "core_start", "core_length")
    )
    half = shiftright(windows.length - core_length + 1, 1)
    n_left = greatest(least(core_start - half + 1, n_windows), lit(0))

    def slice_passage(
        offset: Column, count: Column, new_start: Column, new_length: Column
    ) -> Column:
        earliest = col("earliest").withField("start", col("earliest.start") + offset)
        return struct(
            windows.cut(col("passage"), offset, count + windows.length - 1).alias(
                "passage"
            ),
            count.alias("n_windows"),
            new_start.alias("core_start"),
            new_length.alias("core_length"),
            earliest.alias("earliest"),
        )

    left = slice_passage(lit(0), n_left, core_start - half, core_length + half)
    right = slice_passage(
        n_left, n_windows - n_left, core_start - n_left, windows.length - half + 1
    )
    halves = passages.select("copies", inline(array(left, right))).filter(
        "n_windows > 0"
    )
    return _merge_duplicate_passages(windows, halves)


def _apply_removals(windows: Windows, batches) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for chunk in arrays.rebatch_by_bytes(batches):
        sizes, removed_spans, deduped_texts = [], [], []
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        for text, candidates, retained in zip(texts, chunk["suspect"], chunk["spared"]):
            symbols = windows.split(text)
            bounds = _removed_span_bounds(
                candidates, retained, len(symbols), windows.length
            )
            sizes.append(len(symbols))
            removed_spans.append(list(zip(bounds[::2], bounds[1::2])))
            deduped_texts.append(
                windows.join(
                    symbols, zip([0, *bounds[1::2]], [*bounds[::2], len(symbols)])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_symbols": sizes,
                "removed": pa.array(removed_spans, spans_type),
                "kept": deduped_texts,
            }
        )


def _removed_span_bounds(
    candidates: pa.ListScalar,
    retained: pa.ListScalar,
    n_symbols: int,
    window_length: int,
) -> list:
    """Return alternating start and end offsets of the merged spans that duplicate windows cover."""
    if not candidates.is_valid:
        return []
    deltas = np.zeros(n_symbols + 1, dtype=np.int8)
    for runs, sign in ((candidates, 1), (retained, -1)):
        if runs.is_valid:
            starts, n_windows, _ = _unpack_run(runs.values.to_numpy())
            deltas[starts] += sign
            deltas[starts + n_windows] -= sign
    bounds = np.flatnonzero(deltas)
    bounds[1::2] += window_length - 1
    is_outer = np.ones(len(bounds), dtype=bool)
    is_outer[1:-1] = np.repeat(bounds[1:-1:2] < bounds[2::2], 2)
    return bounds[is_outer].tolist()
