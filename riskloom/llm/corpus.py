"""Shared helpers for corpus operators: document keys and intermediate tables.

Operators read the columns ``doc_id`` (an integer) and ``text`` and ignore all others, regardless
of name. Ids may be null or duplicated, so results are joined back on :func:`document_key`.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from riskloom import files
from riskloom.functions.sql import quoted
from riskloom.runtime import scratch_path

KEY_TYPE = "struct<id: bigint, digest: bigint>"

_MAX_ID = (1 << 63) - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single row can be megabytes, so keep row groups small and check their size early.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, filling nulls with the empty string and replacing invalid UTF-8."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def document_key() -> Column:
    """Build the document join and sort key: the id (nulls last), then a hash of id and text."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        coalesce(doc_id, lit(_MAX_ID)).alias("id"),
        xxhash64(doc_id, col("text").cast("string")).alias("digest"),
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and the sanitized ``text`` of every row."""
    doc_id = col("doc_id").cast("bigint")
    return documents.select(
        document_key().alias("key"), doc_id, sanitize_text().alias("text")
    )


def join_to_documents(documents: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join results to documents on ``key``, nesting the document columns in the struct ``row``."""
    row = struct(*map(quoted, documents.columns))
    keyed = documents.select(document_key().alias("key"), row.alias("row"))
    return keyed.join(results, "key", how)


def total_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def lot(*columns: str) -> Column:
    """Hash ``columns`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(
    rows: DataFrame, sample_size: int, n_rows: int | None = None
) -> pa.Table:
    """Collect a deterministic sample of up to ``sample_size`` rows, independent of partitioning."""
    fraction = (2 * sample_size + 100) / max(
        rows.count() if n_rows is None else n_rows, 1
    )
    sample_key = lot(*rows.columns)
    return (
        rows.filter(sample_key < fraction)
        .orderBy(sample_key)
        .limit(sample_size)
        .toArrow()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table, clean up its shuffle files, and read it back."""
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` as a table in shared scratch storage, so it survives executor loss."""
    return write_table(rows, scratch_path(rows.sparkSession, name))


@contextmanager
def stored_for_now(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table on exit. Use for large temporary tables."""
    path = scratch_path(rows.sparkSession, name)
    table = write_table(rows, path)
    try:
        yield table
    finally:
        files.remove(rows.sparkSession, path)
