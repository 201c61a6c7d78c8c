"""Feature blocks from the lender's history: previous applications, loans, repayments and cards."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import feature_columns, string_columns
from riskloom.functions.numeric import difference, positive_part, ratio
from riskloom.functions.sql import sql_literals, alias_exprs
from riskloom.operators import rollup
from riskloom.operators.cleaning import marker_to_null, nan_to_null
from riskloom.operators.encoding import Vocabulary, fit_vocabulary, level_conditions
from riskloom.operators.reshaping import union_all
from riskloom.runtime import prepare_output_folder, store
from riskloom.sources.schemas import APPLICANT, LOAN, MISSING_DATE_SENTINEL
from riskloom.sources.tables import read_table, read_tables

# Day columns in previous applications that use the missing-date sentinel.
PREVIOUS_DATES = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)

# Feature prefix and row filter for each segment of previous applications.
PREVIOUS_SEGMENTS = {
    "prev": rollup.ALL_ROWS,
    "approved": "name_contract_status = 'Approved'",
    "refused": "name_contract_status = 'Refused'",
}

# Per-applicant aggregations of previous applications.
PREVIOUS_SPEC = {
    "amt_annuity": ("max", "mean"),
    "amt_application": ("max", "mean"),
    "amt_credit": ("max", "mean"),
    "app_credit_perc": ("max", "mean"),
    "amt_down_payment": ("max", "mean"),
    "amt_goods_price": ("max", "mean"),
    "hour_appr_process_start": ("max", "mean"),
    "rate_down_payment": ("max", "mean"),
    "days_decision": ("max", "mean"),
    "cnt_payment": ("mean", "sum"),
}

# Aggregations of the monthly point-of-sale (POS) and cash loan snapshots.
POS_CASH_SPEC = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}

# Derived columns for each repayment: payment ratio, shortfall, days past due and days before due.
PAYMENT_MEASURES = {
    "payment_perc": ratio("amt_payment", "amt_instalment"),
    "payment_diff": difference("amt_instalment", "amt_payment"),
    "dpd": positive_part("days_entry_payment - days_instalment"),
    "dbd": positive_part("days_instalment - days_entry_payment"),
}

SCHEDULE_VERSION = "num_instalment_version"

# Per-applicant aggregations of repayments.
INSTALLMENT_SPEC = {
    SCHEDULE_VERSION: ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("mean", "var"),
    "payment_diff": ("mean", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

# Per-loan aggregations of repayments.
LOAN_SPEC = {
    "amt_payment": ("min", "max", "mean", "median", "sum", "var", "size"),
    SCHEDULE_VERSION: ("nunique",),
    "days_entry_payment": ("min", "max"),
}

# Aggregations applied to every feature column of the credit card snapshots.
CARD_STATISTICS = ("max", "mean", "sum", "var")

# Feature prefix for each table included in the category shares.
SHARE_PREFIXES = {
    "bureau": "buro",
    "previous_application": "prev",
    "pos_cash_balance": "pos",
}


def with_application_credit_ratio(previous: DataFrame) -> DataFrame:
    """Add ``app_credit_perc``, the ratio of the requested amount to the offered amount."""
    return previous.selectExpr(
        "*", f"{ratio('amt_application', 'amt_credit')} AS app_credit_perc"
    )


def with_payment_measures(payments: DataFrame) -> DataFrame:
    """Add the ``PAYMENT_MEASURES`` columns. Unpaid instalments count as neither late nor early."""
    return payments.selectExpr("*", *alias_exprs(PAYMENT_MEASURES))


def previous_block(previous: DataFrame, levels: Vocabulary) -> DataFrame:
    """Aggregate all, approved and refused applications per applicant, with category shares."""
    features = rollup.segment_statistics(PREVIOUS_SPEC, PREVIOUS_SEGMENTS)
    features |= rollup.level_statistics(levels, "prev")
    return rollup.aggregate(
        with_application_credit_ratio(previous), APPLICANT, features
    )


def pos_cash_block(snapshots: DataFrame, levels: Vocabulary) -> DataFrame:
    """Compute arrears statistics, category shares and the snapshot count per applicant."""
    return _aggregate_with_count(snapshots, POS_CASH_SPEC, levels, "pos")


def installment_block(payments: DataFrame, levels: Vocabulary) -> DataFrame:
    """Aggregate lateness, shortfall, payment ratio, amounts and repayment count per applicant."""
    return _aggregate_with_count(
        with_payment_measures(payments), INSTALLMENT_SPEC, levels, "instal"
    )


def credit_card_block(snapshots: DataFrame, levels: Vocabulary) -> DataFrame:
    """Compute ``CARD_STATISTICS`` per applicant for every numeric feature and category level."""
    return _aggregate_with_count(
        snapshots, _card_spec(snapshots), levels, "cc", CARD_STATISTICS
    )


def _card_spec(snapshots: DataFrame) -> rollup.Spec:
    return dict.fromkeys(
        feature_columns(snapshots, without=[APPLICANT, LOAN]), CARD_STATISTICS
    )


def _aggregate_with_count(
    df: DataFrame,
    spec: rollup.Spec,
    levels: Vocabulary,
    prefix: str,
    level_stats: tuple[str, ...] = ("mean",),
) -> DataFrame:
    features = rollup.statistics(spec, prefix)
    features |= rollup.level_statistics(levels, prefix, level_stats)
    return rollup.aggregate(df, APPLICANT, features | {f"{prefix}_count": "count(1)"})


def _drop_level_columns(block: DataFrame, spec: rollup.Spec, prefix: str) -> DataFrame:
    """Select the key, spec features and row count, dropping the data-dependent level columns."""
    return block.select(
        APPLICANT, *rollup.spec_features(spec, prefix), f"{prefix}_count"
    )


def previous_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the block to ``previous``, and return its statistics per applicant and segment."""
    out_dir = prepare_output_folder(spark, out_dir)
    previous = read_table(spark, data_dir, "previous_application")
    block = store(
        previous_block(previous, fit_vocabulary(previous)), f"{out_dir}/previous"
    )
    return rollup.unpivot_segments(block, [APPLICANT], PREVIOUS_SPEC, PREVIOUS_SEGMENTS)


def pos_cash_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the block to ``pos_cash``, and return its arrears statistics per applicant."""
    out_dir = prepare_output_folder(spark, out_dir)
    snapshots = read_table(spark, data_dir, "pos_cash_balance")
    block = store(
        pos_cash_block(snapshots, fit_vocabulary(snapshots)), f"{out_dir}/pos_cash"
    )
    return _drop_level_columns(block, POS_CASH_SPEC, "pos")


def installment_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the block to ``installment``, and return its repayment statistics per applicant."""
    out_dir = prepare_output_folder(spark, out_dir)
    payments = read_table(spark, data_dir, "installments_payments")
    block = store(
        installment_block(payments, fit_vocabulary(payments)), f"{out_dir}/installment"
    )
    return _drop_level_columns(block, INSTALLMENT_SPEC, "instal")


def credit_card_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the block to ``credit_card``, and return its numeric statistics per applicant."""
    out_dir = prepare_output_folder(spark, out_dir)
    snapshots = read_table(spark, data_dir, "credit_card_balance")
    block = store(
        credit_card_block(snapshots, fit_vocabulary(snapshots)),
        f"{out_dir}/credit_card",
    )
    return _drop_level_columns(block, _card_spec(snapshots), "cc")


def sentinel_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previous applications' day columns, with the missing-date sentinel and NaN as null."""
    dates = read_table(spark, data_dir, "previous_application").select(
        LOAN, *PREVIOUS_DATES
    )
    return marker_to_null(nan_to_null(dates), PREVIOUS_DATES, MISSING_DATE_SENTINEL)


def payment_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment ratio, shortfall, days late and days early for each repayment."""
    payments = with_payment_measures(
        read_table(spark, data_dir, "installments_payments")
    )
    return payments.select(LOAN, APPLICANT, "num_instalment_number", *PAYMENT_MEASURES)


def spec_rollup(
    spark: SparkSession,
    data_dir: str,
    key: str = LOAN,
    spec: rollup.Spec = LOAN_SPEC,
    prefix: str = "loan",
) -> DataFrame:
    """Aggregate repayments by ``key`` according to ``spec``; defaults to one row per loan."""
    return rollup.rollup(
        read_table(spark, data_dir, "installments_payments"), key, spec, prefix
    )


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each applicant's history rows in each of their observed categories."""
    shares = [
        rollup.level_shares(df, APPLICANT, string_columns(df)).selectExpr(
            APPLICANT,
            f"concat_ws('_', '{SHARE_PREFIXES[table]}', column_name, category, 'mean') AS feature",
            "share",
        )
        for table, df in read_tables(spark, data_dir, SHARE_PREFIXES).items()
        if string_columns(df)
    ]
    return union_all(shares)


def card_status_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the max, mean, sum and variance of each card status indicator per applicant."""
    snapshots = read_table(
        spark, data_dir, "credit_card_balance", needs=["card_status"]
    )
    statuses = fit_vocabulary(snapshots, ["card_status"])
    count_exprs = ", ".join(
        f"count_if({condition})" for condition in level_conditions(statuses).values()
    )
    formulas = rollup.indicator_formulas("hits", "size")
    return (
        rollup.aggregate(
            snapshots,
            APPLICANT,
            {"size": "count(1)", "counts": f"array({count_exprs})"},
        )
        .selectExpr(APPLICANT, "size", "posexplode(counts) AS (place, hits)")
        .selectExpr(
            APPLICANT,
            f"array({sql_literals(statuses['card_status'])})[place] AS category",
            *alias_exprs(
                {f"indicator_{stat}": formulas[stat] for stat in CARD_STATISTICS}
            ),
        )
    )


JOBS = (
    previous_features,
    pos_cash_features,
    installment_features,
    credit_card_features,
    sentinel_to_null,
    payment_lateness,
    spec_rollup,
    category_shares,
    card_status_stats,
)
