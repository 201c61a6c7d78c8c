"""From raw documents to packed training windows, in five stages.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage takes the session, the previous stage's output and the input directory. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import write_table
from riskloom.llm.credentials import redact_secrets
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.language_id import drop_rejected, train_language_model
from riskloom.llm.mixture_packing import pack_mixture
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.queries import (
    END_OF_DOCUMENT_ID,
    PACKING_VOCABULARY,
    read_corpus_table,
)
from riskloom.llm.tokens import read_vocabulary
from riskloom.runtime import scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled rows and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. If no row is labelled, the rest are kept.
    """
    return drop_rejected(docs, train_language_model(docs))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact, near-duplicate and repeated rows, keeping one with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and their linked parts without dropping any documents."""
    return redact_secrets(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into windows matching the source mixture; return segments with token ids."""
    return pack_mixture(
        docs, read_vocabulary(spark, PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_credentials),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage's output is written to ``out_dir/<stage>`` and read back for the next stage.
    ``out_dir`` defaults to a scratch directory. Fails rather than overwriting an existing table.
    """
    out_dir = out_dir or scratch_path(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="new folder for a table per stage")
    options = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, options.data_dir, options.out_dir)
