"""Approximate nearest-neighbour search by cosine similarity, using a recall-calibrated k-means tree.

Consecutive leaves are grouped into *cells*. Both the indexed rows and the queries that visit a cell
are packed into blocks of bounded size, and each pair of blocks is scored independently. A skewed
leaf therefore produces more blocks, not larger ones. Vectors are stored and shuffled at their input
precision, and upcast to double only for scoring. Consecutive cells are grouped into *regions*, and
a query is shuffled once to each region that it visits.

Ties are broken by the smaller id, so a row ranked behind more than ``k`` duplicates of its vector is
never in the top ``k``. Such rows are indexed in separate blocks, which a search reads only if its
``k`` is large enough to include them.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    desc,
    greatest,
    row_number,
)

from riskloom.functions.batches import to_matrix
from riskloom.llm import arrays
from riskloom.llm.corpus import bounded_sample, shuffle_partitions, materialize
from riskloom.llm.kmeans_tree import KMeansTree

_log = logging.getLogger(__name__)

_BLOCK_BYTES = 1 << 20
_BLOCK_ROWS = 1024
_MAX_LEAVES_PER_CELL = 32
_MAX_CELLS_PER_REGION = 32
_MIN_REGIONS_PER_CORE = 4
_MIN_SAMPLES_PER_LEAF = 8
_VISIT_GROWTH_FACTOR = 1.1
# Allows for rounding differences between the matrix product and the final fixed-order sum.
_ROUNDING_TOLERANCE = 1e-12
_DUPLICATE_RANK_TIERS = np.array([0, 8, 64, 512], dtype=np.int32)
_INDEX_SCHEMA = "cell int, entries binary, outranked int"
_VISIT_SCHEMA = "region int, entries binary"
_SCORE_SCHEMA = "query_id bigint, vec_id bigint, score double, leaves bigint"


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and the materialized ``blocks`` of all valid rows, keyed by cell."""

    tree: KMeansTree
    entry_type: np.dtype
    leaves_per_cell: int
    blocks: DataFrame

    @property
    def width(self) -> int:
        """The dimension of the indexed vectors."""
        return self.entry_type["vector"].shape[0]

    def contenders(self, k: int) -> DataFrame:
        """Return the blocks that may hold a query's top ``k`` rows, excluding self-matches."""
        return self.blocks.filter(col("outranked") <= k).drop("outranked")


def build_vector_index(
    vectors: DataFrame,
    leaf_size: int = 32,
    branching: int = 16,
    max_sample_values: int = 4_000_000,
) -> VectorIndex:
    """Index every ``embedding`` by its ``vec_id``.

    The tree is fitted on a sample of at most ``max_sample_values`` components in total. Its leaves
    hold about ``leaf_size`` rows, or more if the sample is too small to fit that many leaves.

    A row is skipped if its id or vector is null, if the vector is zero or has a null or non-finite
    component, or if its dimension is not the most common one. Duplicate rows are all indexed.
    """
    width_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("width"))
        .count()
    )
    width, n_rows = width_counts.orderBy(desc("count"), "width").first() or (1, 0)
    valid_df = _filter_valid_vectors(vectors, width)
    sample = bounded_sample(valid_df, max(1, max_sample_values // width), n_rows)
    samples_per_leaf = max(
        leaf_size * len(sample) / max(n_rows, 1), _MIN_SAMPLES_PER_LEAF
    )
    distinct = np.unique(
        _l2_normalize(_embedding_matrix(sample, width)).astype(np.float32), axis=0
    )
    tree = (
        KMeansTree.fit(distinct, samples_per_leaf, branching)
        if n_rows
        else KMeansTree(0, 1)
    )
    per_cell = min(
        _MAX_LEAVES_PER_CELL, math.ceil(_BLOCK_ROWS * tree.n_leaves / max(n_rows, 1))
    )
    row_type = _entry_dtype(valid_df, width)
    entries = valid_df.mapInArrow(
        partial(_build_index_entries, tree, row_type, per_cell), _INDEX_SCHEMA
    )
    return VectorIndex(
        tree,
        row_type,
        per_cell,
        materialize(_group_into_blocks(entries, row_type), "vectors"),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    n_probes: int = 200,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest rows, excluding those with its own ``vec_id``.

    Every query visits as many leaves as ``n_probes`` sampled queries need to reach ``recall``
    against an exact search. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the cosine
    ``score`` in double precision. Ties are broken by the smaller id. A query with fewer than ``k``
    candidates gets fewer results.

    Queries that fail the index's validation are dropped, and duplicate query ids keep the smallest
    vector. Other columns are ignored, and empty input gives an empty result.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall lie in (0, 1]")
    by_id = _filter_valid_vectors(queries, index.width).groupBy("vec_id")
    queries = materialize(by_id.agg(F.min("embedding").alias("embedding")), "queries")
    n_visits = calibrate_visits(index, bounded_sample(queries, n_probes), k, recall)
    _log.info("each query visits %d of %d leaves", n_visits, index.tree.n_leaves)
    n_regions = (
        _MIN_REGIONS_PER_CORE * queries.sparkSession.sparkContext.defaultParallelism
    )
    n_cells = math.ceil(index.tree.n_leaves / index.leaves_per_cell)
    per_region = min(_MAX_CELLS_PER_REGION, max(1, n_cells // n_regions))
    query_type = _query_dtype(queries, index.width, per_region)
    # Queries are small but expensive to route, so data size is a poor guide to the partition count.
    visits = queries.repartition(
        shuffle_partitions(queries.sparkSession), "vec_id"
    ).mapInArrow(
        partial(
            _build_query_entries,
            index.tree,
            query_type,
            index.leaves_per_cell,
            n_visits,
        ),
        _VISIT_SCHEMA,
    )
    query_blocks = _group_into_blocks(visits, query_type).toDF("region", "queries")
    index_blocks = index.contenders(k).selectExpr(
        "*", f"int(cell DIV {per_region}) AS region"
    )
    # Force a sort-merge join: Spark sizes the visits like the queries and would broadcast them.
    pairs = query_blocks.join(index_blocks.hint("merge"), "region")
    score_pairs = partial(_score_pairs, index.entry_type, query_type, k)
    scores = pairs.mapInArrow(score_pairs, _SCORE_SCHEMA)
    return _top_k_per_query(scores, k).select("query_id", "rank", "vec_id", "score")


def calibrate_visits(
    index: VectorIndex, probes: pa.Table, k: int, recall: float
) -> int:
    """Return the number of leaf visits needed to reach ``recall`` on the probe queries."""
    if not len(probes):
        return index.tree.n_leaves
    ids = probes["vec_id"].to_numpy()
    vectors = _embedding_matrix(probes, index.width)
    full_scan_probes = _build_entries(
        _record_dtype("<f8", index.width), ids, -1, vectors
    )
    score_all = partial(_score_probes, index.entry_type, full_scan_probes, k)
    exact_scores = index.contenders(k).mapInArrow(
        score_all, f"{_SCORE_SCHEMA}, cell int"
    )
    ground_truth = _top_k_per_query(exact_scores, k).collect()
    target_leaves = {probe: [] for probe in ids.tolist()}
    for row in ground_truth:
        target_leaves[row.query_id].append(
            row.cell * index.leaves_per_cell + row.leaves.bit_length() - 1
        )

    hit_ranks = []
    for unit_vector, leaves in zip(_l2_normalize(vectors), target_leaves.values()):
        ranked_leaves = enumerate(index.tree.best_bins(unit_vector))
        hits = (rank for rank, leaf in ranked_leaves for _ in range(leaves.count(leaf)))
        hit_ranks += islice(hits, len(leaves))
    n_visits = 0
    while sum(rank < n_visits for rank in hit_ranks) < recall * len(ground_truth):
        n_visits = math.floor(n_visits * _VISIT_GROWTH_FACTOR) + 1
    # A leaf may hold a single row, and a query needs k rows besides its self-match.
    return min(max(n_visits, k + 1), index.tree.n_leaves)


def _filter_valid_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    embedding = col("embedding").cast(
        "array<float>" if _is_float32(vectors) else "array<double>"
    )
    df = vectors.select(col("vec_id").cast("bigint"), embedding)
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    # For a finite vector, array_contains(inf) returns null if and only if a component is null.
    has_no_nulls = ~array_contains("embedding", math.inf)
    df = df.dropna(subset="vec_id").filter(
        has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )
    return df if width is None else df.filter(F.size("embedding") == width)


def _is_float32(vectors: DataFrame) -> bool:
    return vectors.select("embedding").dtypes[0][1] == "array<float>"


def _embedding_matrix(rows: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    return to_matrix(pa.chunked_array(rows["embedding"]).combine_chunks(), width)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64, order="C")
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _entry_dtype(vectors: DataFrame, width: int) -> np.dtype:
    return _record_dtype("<f4" if _is_float32(vectors) else "<f8", width)


def _query_dtype(queries: DataFrame, width: int, per_region: int) -> np.dtype:
    """Return the dtype of a query entry, with a bitmask of visited leaves per cell of a region."""
    vector_type = _entry_dtype(queries, width)["vector"]
    return np.dtype(
        [("id", "<i8"), ("leaves", "<u4", (per_region,)), ("vector", vector_type)]
    )


def _record_dtype(component_type: str, width: int) -> np.dtype:
    """Return the dtype of a vector entry, with a bitmask of its assigned or visited leaves in a cell."""
    return np.dtype(
        [("id", "<i8"), ("leaves", "<i8"), ("vector", component_type, (width,))]
    )


def _build_entries(
    entry_type: np.dtype, ids, leaf_masks, vectors: np.ndarray
) -> np.ndarray:
    entries = np.empty(len(ids), entry_type)
    entries["id"], entries["leaves"], entries["vector"] = ids, leaf_masks, vectors
    return entries


def _entries_to_batch(
    key_col: str, key_values: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    column = arrays.binary_column(entries, np.arange(len(entries) + 1))
    return pa.record_batch({key_col: key_values.astype(np.int32), "entries": column})


def _build_index_entries(
    tree: KMeansTree, entry_type: np.dtype, per_cell: int, batches
):
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _embedding_matrix(batch, *entry_type["vector"].shape)
        cells, slots = np.divmod(
            tree.leaves_of(_l2_normalize(vectors)).astype(np.int64), per_cell
        )
        rows = _entries_to_batch(
            "cell", cells, _build_entries(entry_type, ids, 1 << slots, vectors)
        )
        yield rows.append_column(
            "outranked", pa.array(_duplicate_rank_tiers(ids, vectors))
        )


def _duplicate_rank_tiers(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Count the smaller ids in the batch that share each row's vector, rounded down to a tier."""
    values = arrays.binary_column(
        vectors.ravel(), np.arange(len(ids) + 1) * vectors.shape[1]
    )
    codes = values.dictionary_encode().indices.to_numpy()
    order = np.lexsort([ids, codes])
    run_starts, n_copies = arrays.find_runs(codes[order])
    dense_ranks = np.cumsum(arrays.changes(codes[order], ids[order]))
    n_smaller = np.empty_like(ids)
    n_smaller[order] = dense_ranks - np.repeat(dense_ranks[run_starts], n_copies)
    return _DUPLICATE_RANK_TIERS[
        np.searchsorted(_DUPLICATE_RANK_TIERS, n_smaller, side="right") - 1
    ]


def _build_query_entries(
    tree: KMeansTree, entry_type: np.dtype, per_cell: int, n_visits: int, batches
):
    (per_region,) = entry_type["leaves"].shape
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        vectors = _embedding_matrix(batch, *entry_type["vector"].shape)
        for query_id, vector, unit_vector in zip(ids, vectors, _l2_normalize(vectors)):
            cells, slots = np.divmod(
                list(islice(tree.best_bins(unit_vector), n_visits)), per_cell
            )
            regions, region_idx = np.unique(cells // per_region, return_inverse=True)
            leaf_masks = np.zeros((len(regions), per_region), np.int64)
            np.add.at(leaf_masks, (region_idx, cells % per_region), 1 << slots)
            entries = _build_entries(
                entry_type, np.full(len(regions), query_id), leaf_masks, vector
            )
            yield _entries_to_batch("region", regions, entries)


def _group_into_blocks(entries: DataFrame, entry_type: np.dtype) -> DataFrame:
    """Concatenate ``entries`` into blocks of bounded size, grouping by all other columns."""
    size = min(_BLOCK_ROWS, math.ceil(_BLOCK_BYTES / entry_type.itemsize))
    keys = entries.drop("entries").columns
    grouped = entries.hint("rebalance", keys[0]).sortWithinPartitions(keys)
    return grouped.mapInArrow(
        partial(_pack_blocks, size), entries.select(*keys, "entries").schema
    )


def _pack_blocks(size: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, (data, offsets) = batch.drop_columns("entries"), arrays.raw_bytes(
            batch["entries"]
        )
        _, n_entries = arrays.find_runs(*(key.to_numpy() for key in keys.columns))
        block_starts = np.flatnonzero(arrays.concat_ranges(0, n_entries) % size == 0)
        blocks = arrays.binary_column(
            data, np.append(offsets[block_starts], offsets[-1])
        )
        yield keys.take(block_starts).append_column("entries", blocks)


def _unpack_blocks(blocks: pa.Array, entry_type: np.dtype) -> Iterator[np.ndarray]:
    return (np.frombuffer(block.as_buffer(), entry_type) for block in blocks)


def _score_pairs(row_type: np.dtype, query_type: np.dtype, k: int, batches):
    (per_region,) = query_type["leaves"].shape
    cell_query_type = _record_dtype("<f8", *query_type["vector"].shape)
    for batch in batches:
        join_sides = _unpack_blocks(batch["queries"], query_type), _unpack_blocks(
            batch["entries"], row_type
        )
        block_scores = []
        for cell_idx, queries, rows in zip(
            batch["cell"].to_numpy() % per_region, *join_sides
        ):
            active = queries[queries["leaves"][:, cell_idx] != 0]
            cell_queries = _build_entries(
                cell_query_type,
                active["id"],
                active["leaves"][:, cell_idx],
                active["vector"],
            )
            block_scores.append(_top_k_in_block(cell_queries, rows, k))
        scores = pa.concat_batches(block_scores)
        sort_keys = (
            scores[name].to_numpy() for name in ("query_id", "vec_id", "score")
        )
        yield scores.take(_top_k_indices(*sort_keys, k))


def _score_probes(row_type: np.dtype, probes: np.ndarray, k: int, batches):
    for batch in batches:
        for cell, rows in zip(
            batch["cell"], _unpack_blocks(batch["entries"], row_type)
        ):
            top_k = _top_k_in_block(probes, rows, k)
            yield top_k.append_column("cell", pa.repeat(cell, len(top_k)))


def _top_k_in_block(queries: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """Return each query's top ``k`` rows among the leaves that it visits."""
    query_vectors = _l2_normalize(queries["vector"])
    row_vectors = _l2_normalize(rows["vector"])
    approx_scores = np.full((len(queries), len(rows)), -np.inf)
    for leaf in np.unique(rows["leaves"]):
        leaf_queries = np.flatnonzero(queries["leaves"] & leaf)
        in_leaf = rows["leaves"] == leaf
        approx_scores[np.ix_(leaf_queries, in_leaf)] = (
            query_vectors[leaf_queries] @ row_vectors[in_leaf].T
        )
    approx_scores[queries["id"][:, None] == rows["id"]] = -np.inf
    kth = max(len(rows) - k, 0)
    cutoff = np.partition(approx_scores, kth, axis=1)[:, kth, None]
    query_idx, row_idx = np.nonzero(approx_scores > cutoff - _ROUNDING_TOLERANCE)

    # Rescore with a fixed summation order so equal vectors get identical scores in every block.
    scores = np.empty(len(row_idx))
    for chunk in arrays.slice_by_budget(
        np.full(len(row_idx), row_vectors[0].nbytes), 8 * _BLOCK_BYTES
    ):
        scores[chunk] = (
            query_vectors[query_idx[chunk]] * row_vectors[row_idx[chunk]]
        ).sum(axis=1)
    order = _top_k_indices(query_idx, rows["id"][row_idx], scores, k)
    return pa.record_batch(
        {
            "query_id": queries["id"][query_idx[order]],
            "vec_id": rows["id"][row_idx[order]],
            "score": scores[order],
            "leaves": rows["leaves"][row_idx[order]],
        }
    )


def _top_k_indices(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's ``k`` highest scores."""
    order = np.lexsort([ids, -scores, query_ids])
    return order[arrays.concat_ranges(0, arrays.find_runs(query_ids[order])[1]) < k]


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return scores.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
