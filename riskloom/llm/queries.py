"""Queries that run the corpus operators on an input directory and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm.credentials import SECRET_PATTERNS, STRONG_PATTERNS, find_secrets
from riskloom.llm.decontamination import measure_contamination
from riskloom.llm.html_extraction import extract_main_text, train_content_model
from riskloom.llm.language_id import detect_language, train_language_model
from riskloom.llm.mixture_packing import pack_mixture
from riskloom.llm.near_dedup import cluster_near_duplicates
from riskloom.llm.neighbours import build_vector_index, nearest_neighbours
from riskloom.llm.suffix_array_dedup import remove_later_occurrences
from riskloom.llm.suffix_tree_dedup import remove_repeated_windows
from riskloom.llm.tokens import read_vocabulary

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _n_removed() -> Column:
    return expr(
        "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated 100-byte substrings and summarize each document."""
    return remove_later_occurrences(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _n_removed(),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def mixture_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences that match the corpus's source mixture."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_mixture(
        documents_df, read_vocabulary(spark, PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word sequences and summarize each document."""
    return remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", "n_words", _n_removed(), sha2("text", 256).alias("kept_sha256"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("key")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of strong matches, plus all reported spans, for each document.

    Strong matches are reported in full, so the span of an assignment starts at the variable name.
    """
    strong_kinds = [pattern.name for pattern in STRONG_PATTERNS]

    def to_report_span(span: Column) -> Column:
        start = when(span.kind.isin(strong_kinds), span.match_start).otherwise(
            span.start
        )
        rank = array_position(
            lit([pattern.name for pattern in SECRET_PATTERNS]), span.kind
        )
        fields = {"start": start, "rank": rank, "end": span.end, "kind": span.kind}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    secrets_df = find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return secrets_df.withColumn(
        "spans", sort_array(transform("spans", to_report_span))
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = detect_language(
        train_language_model(documents_df.filter(~is_held_out))
    )
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("verdict")
    )
    return scored_df.select("doc_id", "held_out", "verdict.*")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlapping words and benchmark items, using 10-word windows."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(*tables).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, train_content_model(pages_df)).select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "confidence",
    )


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50.

    Self-matches are excluded.
    """
    vectors_df = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_vector_index(vectors_df), vectors_df.filter("vec_id % 50 = 0"), k=5
    )
