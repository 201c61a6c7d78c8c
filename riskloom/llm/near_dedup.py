"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

1. Exact duplicates collapse into one node, whose BagMinHash signature is split into LSH bands.
2. Nodes with a matching band share a bucket. Each is verified against the bucket's most central
   member, so the number of comparisons is linear in the bucket size.
3. A bucket that still spans several clusters may contain more edges. Candidate pairs among its
   members are pruned using their rarest shingles (the prefix and positional filters of Xiao,
   Wang, Lin and Yu 2008) and a parity bitmap of all their shingles (Sandes, Teodoro and Melo
   2020). These filters have no false negatives and are cheap when texts only share boilerplate.
4. Candidates are compared in rounds of increasing size, and clusters are merged after each round.
   A large, sparsely connected cluster merges early, so its remaining pairs are never generated.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
    unhex,
)

from riskloom.functions.sql import columns
from riskloom.llm import arrays
from riskloom.llm.bag_minhash import (
    compute_band_keys,
    rows_per_band,
    build_shingle_bags,
    compute_signatures,
)
from riskloom.llm.components import connected_components, distinct_edges, relabel
from riskloom.llm.corpus import (
    KEY_TYPE,
    join_to_documents,
    select_keyed_texts,
    lot,
    materialize,
    stored_for_now,
)

# Tolerance so that floating-point rounding cannot exclude a pair exactly at the threshold.
_EPSILON = 1e-9
_HAS_MULTIPLE_LABELS = "min(label) < max(label)"
_PARITY_WORDS = 16
# Minimum number of probes per round for the shingle with the most probes.
_MIN_ROUND_SIZE = 128
_ROUND_GROWTH_FACTOR = 4


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    signature_size: int = 128,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster documents transitively connected by similarities of at least ``threshold``.

    Similarity is computed exactly, as the intersection over union of two multisets of lower-cased
    shingles. LSH banding misses a pair with probability at most ``miss_rate``.

    Returns one row per input row: ``key``, ``doc_id``, ``class_id`` (the smallest ID in the
    cluster), ``class_size`` and ``keep``, which flags that document as the cluster representative.

    A short text is a single shingle, and long texts are not truncated. Null or blank texts match
    nothing and are kept. Null IDs sort last, and different texts with the same ID are ordered by
    hash. Rows with the same ID and text get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and a shingle must hold a word"
        )
    band_rows = rows_per_band(signature_size, threshold, miss_rate)
    texts = select_keyed_texts(documents)
    sketches = texts.withColumn("content", unhex(sha2("text", 256))).mapInArrow(
        partial(_compute_sketches, shingle_words, signature_size, band_rows),
        f"key {KEY_TYPE}, doc_id bigint, content binary, buckets array<bigint>",
    )
    sketches = materialize(sketches, "sketches")
    nodes = (
        sketches.filter(F.size("buckets") > 0)
        .groupBy("content")
        .agg(
            F.min(struct("key", "doc_id")).alias("first"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    labels = _label_nodes(nodes, texts, threshold, shingle_words)

    labelled = relabel(nodes.drop("buckets"), "node", labels)
    clusters = _with_group_totals(
        labelled, "node", head="min(first)", class_size="sum(copies)"
    )
    representative = coalesce("head", struct("key", "doc_id"))
    return sketches.join(clusters, "content", "left").select(
        "key",
        "doc_id",
        representative["doc_id"].alias("class_id"),
        coalesce("class_size", lit(1)).alias("class_size"),
        (representative["key"] == col("key")).alias("keep"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row per cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    representatives = (
        cluster_near_duplicates(documents, **options).filter("keep").select("key")
    )
    matched = join_to_documents(
        documents, materialize(representatives, "heads"), "left_semi"
    )
    return matched.dropDuplicates(["key"]).select("row.*")


def _with_group_totals(
    df: DataFrame, key: str, having: str = "true", **agg_exprs: str
) -> DataFrame:
    """Join per-group aggregates onto each row, keeping only groups that satisfy ``having``.

    The aggregates are materialized first, because only then can Spark split a skewed join key.
    """
    aggregates = df.groupBy(key).agg(*columns(**agg_exprs)).filter(having)
    return df.join(materialize(aggregates, "totals"), key)


def _compute_sketches(
    width: int, size: int, band_rows: int, batches
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, 1 << 18):
        bags = build_shingle_bags(batch["text"], width)
        keys = compute_band_keys(compute_signatures(bags, size), band_rows)
        has_words = bags.n_distinct > 0
        buckets = arrays.list_column(keys[has_words].ravel(), has_words * keys.shape[1])
        yield batch.drop_columns("text").append_column("buckets", buckets)


def _label_nodes(
    nodes: DataFrame, texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Assign a cluster ``label`` to every ``node`` that shares a bucket with another node."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    members = _with_group_totals(
        entries, "bucket", "n_members > 1", n_members="count(1)"
    )
    members = materialize(members, "members")
    centrality = members.groupBy("node").agg(F.sum("n_members").alias("centrality"))
    centrality = materialize(centrality, "centrality")
    candidate_keys = nodes.join(centrality, "node", "left_semi").select(
        "node", "first.key"
    )
    node_texts = (
        texts.join(candidate_keys, "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )

    with stored_for_now(node_texts, "candidates") as candidates:
        verify = partial(_verified, candidates, threshold, width)
        with_centrality = members.join(centrality, "node")
        with_leader = _with_group_totals(
            with_centrality, "bucket", leader="max(struct(centrality, node)).node"
        )
        edges = verify(distinct_edges(with_leader, "node", "leader"))
        labels = candidates.select("node", col("node").alias("label"))
        labels = materialize(
            relabel(labels, "label", connected_components(edges)), "labels"
        )

        labelled = members.filter("n_members > 2").join(labels, "node")
        unresolved = _with_group_totals(
            labelled, "bucket", "is_split", is_split=_HAS_MULTIPLE_LABELS
        )
        unresolved = candidates.join(
            unresolved.select("node", "label").distinct(), "node"
        )
        return _merge_clusters_in_rounds(
            _build_prefix_index(unresolved, threshold, width), labels, threshold, verify
        )


def _min_overlap_fraction(threshold: float) -> float:
    """Return the minimum overlap of two similar sets, as a fraction of the sum of their sizes."""
    return threshold / (1 + threshold) - _EPSILON


def _build_prefix_index(nodes: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return one row per node and ``token`` that could be the rarest it shares with a match.

    With shingles sorted by ascending frequency, the overlap of two texts is bounded by ``rest``,
    the length of each text's suffix starting at their first shared shingle.
    """
    token_sets = nodes.mapInArrow(
        partial(_build_token_sets, width),
        "node bigint, label bigint, tokens array<bigint>, parity array<bigint>",
    )
    token_sets = materialize(token_sets, "shingles")
    tokens = token_sets.selectExpr("*", "size(tokens) AS size")
    tokens = tokens.selectExpr("node", "label", "size", "explode(tokens) AS token")
    token_aggs = {
        "n_nodes": "count(1)",
        "smallest": "min(size)",
        "crosses": _HAS_MULTIPLE_LABELS,
    }
    frequency_window = Window.partitionBy("node").orderBy(desc("n_nodes"), "token")
    min_total_size = greatest("smallest", threshold * col("size")) + col("size")
    prefixes = (
        _with_group_totals(tokens, "token", "crosses", **token_aggs)
        .withColumn("rest", row_number().over(frequency_window))
        .filter(col("rest") >= _min_overlap_fraction(threshold) * min_total_size)
        .select("token", "node", "label", "size", "rest")
    )
    return materialize(
        prefixes.join(token_sets.select("node", "parity"), "node"), "prefixes"
    )


def _merge_clusters_in_rounds(
    prefixes: DataFrame,
    labels: DataFrame,
    threshold: float,
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge all clusters connected by an edge among ``prefixes`` and return the updated labels.

    Each round samples a fraction of the nodes, matches them against all remaining nodes and then
    removes them. Every pair is therefore considered, unless its clusters have already merged.
    """
    fraction = 0.0
    while fraction < 1:
        probes = _select_probes(prefixes)
        max_probes = probes.groupBy("token").count().agg(F.max("count")).first()[0]
        if not max_probes:
            break
        fraction = max(
            _ROUND_GROWTH_FACTOR * fraction, fraction + _MIN_ROUND_SIZE / max_probes
        )
        in_round = lot("node") < fraction
        forward_pairs = _find_candidate_pairs(
            probes.filter(in_round), prefixes, threshold
        )
        reverse_pairs = _find_candidate_pairs(
            probes.filter(~in_round), prefixes.filter(in_round), threshold
        )
        edges = verify(distinct_edges(forward_pairs.union(reverse_pairs), "a", "b"))
        if not edges.isEmpty():
            merged = connected_components(
                relabel(relabel(edges, "a", labels), "b", labels)
            )
            labels = materialize(relabel(labels, "label", merged), "labels")
            prefixes = relabel(prefixes, "label", merged)
        if fraction < 1:
            prefixes = materialize(prefixes.filter(~in_round), "prefixes")
    return labels


def _select_probes(prefixes: DataFrame) -> DataFrame:
    """Select the rows that probe the prefix index: those outside each shingle's largest cluster."""
    counts = prefixes.groupBy("token", "label").count()
    largest = counts.groupBy("token").agg(
        expr("max(struct(count, label)).label AS largest")
    )
    probes = prefixes.join(materialize(largest, "largest"), "token").filter(
        "label != largest"
    )
    return materialize(probes.drop("largest"), "seekers")


def _find_candidate_pairs(
    probes: DataFrame, prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs ``(a, b)`` from different clusters that could meet the threshold.

    Each differing bit between two parity bitmaps implies a shingle present in only one text.
    """
    total_size = col("x.size") + col("y.size")
    bit_diffs = (
        expr(f"bit_count(x.parity[{i}] ^ y.parity[{i}])") for i in range(_PARITY_WORDS)
    )
    max_overlap = least("x.rest", "y.rest", (total_size - sum(bit_diffs)) / 2)
    return (
        probes.alias("x")
        .join(prefixes.alias("y"), "token")
        .filter("x.label != y.label")
        .filter(max_overlap >= _min_overlap_fraction(threshold) * total_size)
        .selectExpr("x.node AS a", "y.node AS b")
    )


def _build_token_sets(width: int, batches) -> Iterator[pa.RecordBatch]:
    """Yield each text's tokens and a parity bitmap in which every token flips one bit."""
    for batch in arrays.rebatch_by_bytes(batches):
        tokens, offsets = build_shingle_bags(batch["text"], width).occurrences()
        sizes = np.diff(offsets)
        parity = np.zeros((len(batch), _PARITY_WORDS), dtype=np.int64)
        word, bit = np.divmod(tokens % (64 * _PARITY_WORDS), 64)
        np.bitwise_xor.at(parity, (arrays.segment_ids(sizes), word), 1 << bit)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "label": batch["label"],
                "tokens": arrays.list_column(tokens, sizes),
                "parity": arrays.list_column(
                    parity.ravel(), np.full(len(batch), _PARITY_WORDS)
                ),
            }
        )


def _verified(
    texts: DataFrame, threshold: float, width: int, pairs: DataFrame
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact similarity meets the threshold."""
    for side in "ab":
        pairs = pairs.join(texts.toDF(side, f"text_{side}"), side)
    edges = pairs.mapInArrow(
        partial(_verify_pairs, threshold, width), "a bigint, b bigint"
    )
    return materialize(edges, "links")


def _verify_pairs(threshold: float, width: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_bytes(batches, columns=["text_a", "text_b"]):
        texts = pa.concat_arrays([batch["text_a"], batch["text_b"]]).dictionary_encode()
        tokens, offsets = build_shingle_bags(texts.dictionary, width).occurrences()
        token_sets = np.split(tokens, offsets[1:-1])
        is_match = []
        for i, j in texts.indices.to_numpy().reshape(2, -1).T:
            overlap = len(
                np.intersect1d(token_sets[i], token_sets[j], assume_unique=True)
            )
            is_match.append(
                overlap / (len(token_sets[i]) + len(token_sets[j]) - overlap)
                >= threshold
            )
        yield batch.select(["a", "b"]).filter(pa.array(is_match))
