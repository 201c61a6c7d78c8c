"""Detect and drop training documents that contain benchmark text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    expr,
    sort_array,
    struct,
)

from riskloom.llm.corpus import join_to_documents, materialize, stored_for_now
from riskloom.llm.inverted_index import build_index, indexed_documents, search

_COVERED_WORDS_SQL = """
aggregate(
    matches,
    named_struct('count', 0L, 'reach', 0L),
    (so_far, span) -> named_struct(
        'count', so_far.count + greatest(span.end - greatest(span.start, so_far.reach), 0),
        'reach', greatest(span.end, so_far.reach))
).count
"""


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index the documents and search for every ``window``-word n-gram of each benchmark item.

    Shorter items are searched as a single phrase. A match may contain up to ``slop`` extra words.

    Returns one row per input row: ``key``, ``doc_id``, ``n_words``, ``matches`` (``start``, ``end``
    and ``item_id``), ``n_hit`` (the number of words covered by a match) and the sorted ``items``.

    Null or blank documents and items have no words and never match. Long texts are indexed in
    full. Items that share an id count once, and a null item id becomes the empty string. Each
    document row is evaluated on its own text, even if its id is null or duplicated. Other columns
    are ignored. An empty corpus gives no rows, and an empty benchmark gives no matches.
    """
    with stored_for_now(build_index(documents), "index") as index:
        matches = search(index, benchmark, window, slop)
        indexed_docs = materialize(indexed_documents(index), "indexed")
    matches_by_key = matches.groupBy("key").agg(
        sort_array(collect_set(struct("start", "end", "item_id"))).alias("matches")
    )
    return (
        indexed_docs.join(matches_by_key, "key", "left")
        .withColumn("matches", coalesce("matches", array()))
        .withColumn("n_hit", expr(_COVERED_WORDS_SQL))
        .withColumn("items", sort_array(array_distinct("matches.item_id")))
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows in which :func:`measure_contamination` finds a match, keeping all columns."""
    contaminated_keys = (
        measure_contamination(documents, benchmark, **options)
        .filter("n_hit > 0")
        .select("key")
    )
    return join_to_documents(
        documents, materialize(contaminated_keys, "contaminated"), "left_anti"
    ).select("row.*")
