"""Bureau feature block: aggregate monthly balances by credit, then credits by applicant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions.names import feature_columns
from riskloom.operators import rollup
from riskloom.operators.encoding import Vocabulary, fit_vocabulary, level_conditions
from riskloom.operators.reshaping import melt
from riskloom.runtime import materialize, prepare_output_folder, run_concurrently, store
from riskloom.sources.schemas import APPLICANT, CREDIT
from riskloom.sources.tables import read_tables

# Maps each feature prefix to the SQL condition that selects its credits.
SEGMENTS = {
    "buro": rollup.ALL_ROWS,
    "active": "credit_active = 'Active'",
    "closed": "credit_active = 'Closed'",
}

# Per-applicant aggregations of the credit columns.
CREDIT_SPEC = {
    "days_credit": ("mean", "var"),
    "days_credit_enddate": ("mean",),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("mean",),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("mean", "sum"),
    "amt_credit_sum_debt": ("mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
}

# Per-applicant aggregations of the range and length of each credit's monthly history.
SPAN_SPEC = {
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}

# Expressions that merge partial aggregates of monthly balances.
MONTH_COUNT_AGGREGATES = {
    "months_balance_min": "min(months_balance_min)",
    "months_balance_max": "max(months_balance_max)",
    "months_balance_size": "sum(months_balance_size)",
}


def read_bureau(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the bureau credits and their monthly balances."""
    tables = read_tables(spark, data_dir, ["bureau", "bureau_balance"])
    return tables["bureau"], tables["bureau_balance"]


def to_month_counts(balance: DataFrame) -> DataFrame:
    """Convert each balance row to a one-month partial aggregate in the format of stored totals."""
    return balance.selectExpr(
        "*",
        "months_balance AS months_balance_min",
        "months_balance AS months_balance_max",
        "1L AS months_balance_size",
    )


def credit_summaries(month_counts_df: DataFrame, statuses: Vocabulary) -> DataFrame:
    """Compute the first month, last month, month count and status shares for each credit."""
    share_exprs = rollup.level_statistics(statuses, "", copies="months_balance_size")
    return rollup.aggregate(
        month_counts_df, CREDIT, MONTH_COUNT_AGGREGATES | share_exprs
    )


def credit_holders(bureau: DataFrame) -> DataFrame:
    """Map credits to applicants, collapsing duplicates into a count to avoid join key skew."""
    valid_df = bureau.filter(f"{APPLICANT} IS NOT NULL")
    return valid_df.groupBy(CREDIT, APPLICANT, "credit_active").agg(
        expr("count(1) AS copies")
    )


def select_affected_bureau_rows(
    bureau: DataFrame, credits_df: DataFrame, staging_dir: str
) -> DataFrame:
    """Return all bureau rows for applicants with a credit in the materialized ``credits_df``.

    Each step is written to ``staging_dir`` so Spark knows its size. Spark can then broadcast a
    small result instead of shuffling the full bureau table, or otherwise split skewed applicant
    partitions.
    """
    affected_ids_df = (
        bureau.join(credits_df, CREDIT, "semi").select(APPLICANT).distinct()
    )
    applicants_df = store(affected_ids_df, f"{staging_dir}/applicants")
    return store(
        bureau.join(applicants_df, APPLICANT, "semi"), f"{staging_dir}/credits"
    )


def monthly_features(holders_df: DataFrame, summaries_df: DataFrame) -> DataFrame:
    """Aggregate credit summaries by applicant, weighting credits equally in the status shares."""
    features = rollup.segment_statistics(SPAN_SPEC, SEGMENTS, copies="copies")
    for share_name, column in feature_columns(
        summaries_df, without=[CREDIT, *SPAN_SPEC]
    ).items():
        features[f"buro_{share_name}_mean"] = rollup.statistic_sql(
            column, "mean", copies="copies"
        )
    return rollup.aggregate(
        holders_df.join(summaries_df, CREDIT, "left"), APPLICANT, features
    )


def status_feature_names(statuses: Vocabulary) -> list[str]:
    """Return the status share feature names produced by :func:`monthly_features`."""
    return [f"buro_{status}_mean_mean" for status in level_conditions(statuses)]


def build_block_from_summaries(
    bureau: DataFrame, summaries_df: DataFrame, levels: Vocabulary
) -> DataFrame:
    """Build the per-applicant feature block using credit summaries and the bureau vocabulary."""
    credit_exprs = rollup.segment_statistics(
        CREDIT_SPEC, SEGMENTS
    ) | rollup.level_statistics(levels, "buro")
    monthly_df = monthly_features(credit_holders(bureau), summaries_df)
    return rollup.left_join_blocks(
        rollup.aggregate(bureau, APPLICANT, credit_exprs), [monthly_df], APPLICANT
    )


def bureau_block(
    bureau: DataFrame, balance: DataFrame, levels: Vocabulary, statuses: Vocabulary
) -> DataFrame:
    """Compute category shares and statistics of all, active and closed credits per applicant."""
    return build_block_from_summaries(
        bureau, credit_summaries(to_month_counts(balance), statuses), levels
    )


def bureau_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature block to ``bureau`` and return its statistics per applicant and segment."""
    out_dir = prepare_output_folder(spark, out_dir)
    bureau, balance = read_bureau(spark, data_dir)
    vocabularies = run_concurrently(
        spark, lambda: fit_vocabulary(bureau), lambda: fit_vocabulary(balance)
    )
    block = store(bureau_block(bureau, balance, *vocabularies), f"{out_dir}/bureau")
    return rollup.unpivot_segments(
        block, [APPLICANT], CREDIT_SPEC | SPAN_SPEC, SEGMENTS
    )


def credit_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first month, last month and history length for each bureau row."""
    bureau, balance = read_bureau(spark, data_dir)
    # Materialize before joining so Spark can split partitions skewed by duplicate credit keys.
    summaries_df = materialize(
        credit_summaries(to_month_counts(balance), {}), "credit-summaries"
    )
    return rollup.left_join_blocks(
        bureau.select(CREDIT, APPLICANT), [summaries_df], CREDIT
    )


def bureau_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's mean share of each status across credits with monthly history."""
    bureau, balance = read_bureau(spark, data_dir)
    statuses = fit_vocabulary(balance)
    summaries_df = credit_summaries(to_month_counts(balance), statuses)
    monthly_df = monthly_features(credit_holders(bureau), summaries_df)
    shares_df = melt(monthly_df, [APPLICANT], status_feature_names(statuses))
    return shares_df.selectExpr(APPLICANT, "feature", "value AS share")


JOBS = (bureau_features, credit_month_summary, bureau_status_shares)
