"""History features maintained incrementally with streaming aggregations.

Aggregates live in Spark's state store with no watermark, so late rows are never dropped and results
do not depend on batch boundaries. Each micro-batch upserts only the affected applicants' rows.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.numeric import null_if_nan
from riskloom.operators import rollup
from riskloom.operators.encoding import count_levels
from riskloom.plans.bureau import (
    SPAN_SPEC,
    credit_holders,
    credit_summaries,
    to_month_counts,
)
from riskloom.plans.histories import (
    INSTALLMENT_SPEC,
    SCHEDULE_VERSION,
    with_payment_measures,
)
from riskloom.runtime import (
    prepare_output_folder,
    run_concurrently,
    scratch_path,
    store,
)
from riskloom.sources.keyed_table import LOOKUP_BUCKETS, KeyedTable
from riskloom.sources.schemas import APPLICANT, CREDIT
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.sinks import run, upsert_writer


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream, first within each Arrow batch to reduce shuffle skew from hot keys."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def repayment_writer(payments: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Build a writer that upserts repayment features into a table keyed by applicant.

    Streaming aggregations do not support distinct counts, so schedule versions are deduplicated,
    unioned with the payments as extra rows, and counted with a regular count.
    """
    # Adding zero normalizes -0.0 to 0.0; the state store would treat them as distinct keys.
    versions = payments.selectExpr(
        APPLICANT, f"{null_if_nan(SCHEDULE_VERSION)} + 0 AS sighted"
    )
    distinct_versions = _deduplicate_stream(versions.dropna())
    df = with_payment_measures(payments).unionByName(
        distinct_versions, allowMissingColumns=True
    )
    features = rollup.statistics(INSTALLMENT_SPEC, "instal") | {
        rollup.feature_name("instal", SCHEDULE_VERSION, "nunique"): "count(sighted)",
        "instal_count": "count_if(sighted IS NULL)",
    }
    return upsert_writer(rollup.aggregate(df, APPLICANT, features), table)


def share_writer(
    df: DataFrame, category_col: str, counts: KeyedTable, shares: KeyedTable
) -> DataStreamWriter:
    """Build a writer that upserts counts and shares per applicant and level of ``category_col``.

    A new row changes only one count, but all of that applicant's shares must be recomputed.
    """

    def update_shares(changed_df: DataFrame, batch_label: str) -> None:
        affected_counts = counts.look_up(changed_df, like=changed_df)
        share_expr = f"n_rows / sum(n_rows) OVER (PARTITION BY {APPLICANT}) AS share"
        shares.upsert(affected_counts.selectExpr("*", share_expr), batch_label)

    counts_df = count_levels(
        df.filter(f"{APPLICANT} IS NOT NULL"), [category_col], by=[APPLICANT]
    )
    return upsert_writer(counts_df.drop("column_name"), counts, then=update_shares)


def history_span_writer(
    months: DataFrame,
    bureau: DataFrame,
    credit_table: KeyedTable,
    applicant_table: KeyedTable,
) -> DataStreamWriter:
    """Build a writer that upserts monthly history span and length per credit, then per applicant.

    The credit-to-applicant mapping is materialized once per join key for micro-batch lookups.
    """
    spark = bureau.sparkSession
    mapping = credit_holders(bureau)

    def build_lookup_table(*key_cols: str) -> KeyedTable:
        table = KeyedTable(
            spark, scratch_path(spark, "links"), key_cols, n_buckets=LOOKUP_BUCKETS
        )
        table.upsert(mapping, "all")
        return table

    applicants_by_credit, credits_by_applicant = run_concurrently(
        spark,
        lambda: build_lookup_table(CREDIT, APPLICANT, "credit_active"),
        lambda: build_lookup_table(APPLICANT, CREDIT, "credit_active"),
    )
    features = rollup.statistics(SPAN_SPEC, "buro", copies="copies")

    def update_applicant_features(changed_df: DataFrame, batch_label: str) -> None:
        staging_dir = f"{applicant_table.path}_touched"
        applicants = (
            applicants_by_credit.look_up(changed_df, like=mapping)
            .select(APPLICANT)
            .distinct()
        )
        applicants = store(applicants, f"{staging_dir}/applicants")
        credits_df = store(
            credits_by_applicant.look_up(applicants, like=mapping),
            f"{staging_dir}/credits",
        )
        credit_spans = credits_df.join(
            credit_table.look_up(credits_df, like=changed_df), CREDIT
        )
        applicant_table.upsert(
            rollup.aggregate(credit_spans, APPLICANT, features), batch_label
        )

    return upsert_writer(
        credit_summaries(to_month_counts(months), {}),
        credit_table,
        then=update_applicant_features,
    )


def stream_installment_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the installment payment stream into ``repayment_features`` and return the table."""
    out_dir = prepare_output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/repayment_features", [APPLICANT])
    writer = repayment_writer(
        stream_table(spark, data_dir, "installments_payments"), table
    )
    run(spark, writer, [table.path], every)
    return table.read()


def stream_pos_cash_shares(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the loan snapshot stream into ``loan_status_shares`` and return the table."""
    out_dir = prepare_output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/loan_status_shares", [APPLICANT, "category"])
    snapshots = stream_table(spark, data_dir, "pos_cash_balance", needs=["loan_status"])
    counts = KeyedTable(
        spark, f"{out_dir}/loan_status_counts", table.key, n_buckets=LOOKUP_BUCKETS
    )
    writer = share_writer(snapshots, "loan_status", counts, table)
    run(spark, writer, [table.path, counts.path], every)
    return table.read()


def stream_bureau_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate streamed balances of known credits into ``history_spans`` and return the table."""
    out_dir = prepare_output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/history_spans", [APPLICANT])
    credit_spans = KeyedTable(
        spark, f"{out_dir}/credit_spans", [CREDIT], n_buckets=LOOKUP_BUCKETS
    )
    months = stream_table(spark, data_dir, "bureau_balance")
    writer = history_span_writer(
        months, read_table(spark, data_dir, "bureau"), credit_spans, table
    )
    run(spark, writer, [table.path, credit_spans.path], every)
    return table.read()


JOBS = (stream_installment_features, stream_pos_cash_shares, stream_bureau_months)
