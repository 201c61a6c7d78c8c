"""Distributed connected components, computed without collecting the graph to the driver."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from riskloom.llm.corpus import materialize

# A star graph contracts within two rounds of one node ordering; long paths need it reseeded.
_ROUNDS_PER_ORDER = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to a ``label``, its component's representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor 2020): each round relabels every node
    with the minimum of itself and its neighbours under a random ordering, then drops self-loops.
    The number of rounds is logarithmic, and no step collects a node's adjacency list.
    """
    round_labels = []
    while not round_labels or not edges.isEmpty():
        sort_key = xxhash64(lit(len(round_labels) // _ROUNDS_PER_ORDER), "label")
        candidates = edges.selectExpr(
            "explode(array(a, b)) AS node", "array(a, b) AS ends"
        )
        candidates = candidates.selectExpr("node", "explode(ends) AS label")
        labels = candidates.groupBy("node").agg(
            min_by("label", sort_key).alias("label")
        )
        labels = materialize(labels, "names")
        relabelled = relabel(relabel(edges, "a", labels), "b", labels)
        edges = materialize(distinct_edges(relabelled, "a", "b"), "links")
        round_labels.append(labels)
    return materialize(
        reduce(lambda acc, mapping: relabel(acc, "label", mapping), round_labels),
        "labels",
    )


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    mapping = labels.select(col("node").alias(column), col("label").alias("_new"))
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("_new", column)).select(df.columns)


def distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Normalise edges to ``a < b``, dropping duplicates and self-loops."""
    ordered = df.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    )
    return ordered.filter("a < b").distinct()
