"""Build the feature matrix by joining the application block to the five history blocks."""

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import feature_names
from riskloom.operators import profiling
from riskloom.operators.encoding import CategoricalEncoding, fit_vocabulary
from riskloom.operators.packing import join_packed_blocks, pack, unpack
from riskloom.operators.reshaping import union_all
from riskloom.plans import histories
from riskloom.plans.applications import (
    CONTACT_FLAGS,
    build_application_block,
    filter_eligible,
    fit_encoding,
    filter_labelled,
    unlabelled,
)
from riskloom.plans.bureau import bureau_block
from riskloom.runtime import (
    map_concurrently,
    materialize,
    prepare_output_folder,
    run_concurrently,
    spread,
    store,
)
from riskloom.sources.csv_files import materialize_csv
from riskloom.sources.encodings import Encodings
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATIONS,
    CREDIT,
    HISTORY_TABLES,
    LABEL,
    NON_FEATURE_COLUMNS,
)
from riskloom.sources.tables import Tables, read_tables

log = logging.getLogger(__name__)

Blocks = dict[str, DataFrame]

# Builder function and source tables for each history block, in the matrix's column order.
HISTORY_BLOCKS = {
    "bureau": (bureau_block, ["bureau", "bureau_balance"]),
    "previous": (histories.previous_block, ["previous_application"]),
    "pos_cash": (histories.pos_cash_block, ["pos_cash_balance"]),
    "installment": (histories.installment_block, ["installments_payments"]),
    "credit_card": (histories.credit_card_block, ["credit_card_balance"]),
}

MOST_BROADCAST_IDS = 2_000_000

# Representative columns from every block, present regardless of the data's categorical levels.
OVERVIEW_COLUMNS = """
    sk_id_curr target code_gender flag_own_car flag_own_realty amt_income_total amt_credit
    days_employed ext_source_2 flag_document_3 new_birth_to_employ_ratio
    new_credit_to_annuity_ratio new_doc_ind_kurt new_employ_to_birth_18_ratio new_ext_sources_geo
    new_ext_sources_mean new_ext_sources_std new_inc_by_org new_live_ind_sum
    buro_days_credit_var buro_amt_credit_sum_mean buro_amt_credit_sum_debt_sum
    buro_months_balance_min_min buro_months_balance_size_sum active_days_credit_mean
    active_amt_credit_sum_debt_sum closed_amt_credit_sum_sum closed_months_balance_size_mean
    prev_app_credit_perc_mean prev_days_decision_max prev_cnt_payment_sum
    approved_amt_annuity_mean approved_cnt_payment_sum refused_app_credit_perc_max
    refused_cnt_payment_sum
    pos_months_balance_max pos_sk_dpd_mean pos_count
    instal_num_instalment_version_nunique instal_dpd_mean instal_payment_perc_mean
    instal_payment_perc_var instal_amt_payment_sum instal_count
    cc_amt_balance_mean cc_amt_balance_var cc_amt_drawings_sum cc_count
""".split()

# Optional input columns needed to compute the overview columns.
OVERVIEW_SOURCES = {
    APPLICATIONS: CONTACT_FLAGS,
    "credit_card_balance": ("amt_balance", "amt_drawings"),
}


def fit_encodings(spark: SparkSession, tables: Tables) -> Encodings:
    """Fit each table's vocabulary concurrently, plus codes and medians for the applications."""

    def fit_table(name: str) -> CategoricalEncoding:
        df = tables[name]
        return (
            fit_encoding(df)
            if name == APPLICATIONS
            else CategoricalEncoding(fit_vocabulary(df))
        )

    return map_concurrently(spark, fit_table, tables)


def filter_new_applicants(tables: Tables) -> Tables:
    """Filter to unlabelled applications and, if their ids can be broadcast, to their history rows.

    Above the broadcast limit, the join would cost more than aggregating the full history tables.
    """
    filtered = tables | {APPLICATIONS: unlabelled(tables[APPLICATIONS])}
    applicant_tables = [name for name in HISTORY_TABLES if name != "bureau_balance"]
    joins = [
        (APPLICATIONS, APPLICANT, applicant_tables),
        ("bureau", CREDIT, ["bureau_balance"]),
    ]
    for parent, join_key, children in joins:
        ids_df = filtered[parent].select(join_key)
        if ids_df.count() > MOST_BROADCAST_IDS:
            break
        for name in children:
            filtered[name] = tables[name].join(
                ids_df.hint("broadcast"), join_key, "semi"
            )
    return filtered


def build_blocks(spark: SparkSession, tables: Tables, encodings: Encodings) -> Blocks:
    """Lazily build the application block, if its table is given, followed by the history blocks."""

    def build_block(name: str) -> DataFrame:
        if name == "application":
            applications_df = spread(tables[APPLICATIONS], APPLICANT)
            return build_application_block(applications_df, encodings[APPLICATIONS])
        builder, sources = HISTORY_BLOCKS[name]
        vocabularies = [encodings[source].vocabulary for source in sources]
        return builder(*(tables[source] for source in sources), *vocabularies)

    base_blocks = ["application"] if APPLICATIONS in tables else []
    return map_concurrently(spark, build_block, [*base_blocks, *HISTORY_BLOCKS])


def join_blocks(blocks: Blocks, only: Collection[str] | None = None) -> DataFrame:
    """Return the label and packed features of every eligible applicant, without imputation.

    The history blocks are already partitioned by applicant after aggregation, so the joins shuffle
    only the application block. If ``only`` is given, other features are pruned and never computed.
    """

    def pack_block(name: str, *keep: str) -> DataFrame:
        return pack(
            blocks[name], keep, set(features_of(blocks[name]) if only is None else only)
        )

    history_dfs = [pack_block(name, APPLICANT) for name in HISTORY_BLOCKS]
    return join_packed_blocks(
        pack_block("application", APPLICANT, LABEL), history_dfs, APPLICANT
    )


def read_blocks(
    spark: SparkSession, data_dir: str, needs: Mapping[str, Sequence[str]] | None = None
) -> Blocks:
    """Read the tables in ``data_dir``, fit encodings on them and build all feature blocks."""
    tables = read_tables(spark, data_dir, needs=needs)
    return build_blocks(spark, tables, fit_encodings(spark, tables))


def features_of(rows: DataFrame) -> list[str]:
    """Return the feature names: all numeric columns except the ids and the label."""
    return feature_names(rows, without=NON_FEATURE_COLUMNS)


def feature_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled training ``matrix`` and its ``block_shapes``; return the overview columns.

    Unlabelled applicants are dropped last, so they still contribute to codes, levels and medians.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    blocks = read_blocks(spark, data_dir, OVERVIEW_SOURCES)

    def report_shapes() -> None:
        base_df = blocks["application"].drop(LABEL)
        shapes_df = profiling.block_coverage(
            base_df, blocks | {"application": base_df}, APPLICANT
        )
        for shape in store(shapes_df, f"{out_dir}/block_shapes").take(len(blocks)):
            log.info(
                "block %s: %d rows, %d features",
                shape.block,
                shape.n_rows,
                shape.n_features,
            )

    def write_matrix() -> DataFrame:
        return store(unpack(filter_labelled(join_blocks(blocks))), f"{out_dir}/matrix")

    matrix_df, _ = run_concurrently(spark, write_matrix, report_shapes)
    return matrix_df.select(*OVERVIEW_COLUMNS)


def block_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history block's shape and its join coverage of the eligible applicants."""
    tables = read_tables(spark, data_dir)
    applicants_df = filter_eligible(tables.pop(APPLICATIONS))
    blocks = build_blocks(spark, tables, fit_encodings(spark, tables))
    return profiling.block_coverage(applicants_df, blocks, APPLICANT)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, infinities and range of every training feature."""
    matrix_df = filter_labelled(join_blocks(read_blocks(spark, data_dir)))
    return profiling.profile(matrix_df, features_of(matrix_df))


def export_feature_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Export the six blocks and their join as CSV folders, then read back and summarize each.

    Keys are included, missing values are empty fields, and a rerun overwrites the output. Each
    block is materialized once to a scratch table that is reused for its export and the join.
    The files are ``.csv.gz``, or plain text if ``compression`` is ``none``.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    lazy_dfs = read_blocks(spark, data_dir)
    blocks = map_concurrently(
        spark, lambda name: materialize(lazy_dfs[name], name, "zstd"), lazy_dfs
    )
    outputs = {"joined": unpack(join_blocks(blocks)), **blocks}

    def export(name: str) -> DataFrame:
        written_df = materialize_csv(outputs[name], f"{out_dir}/{name}", compression)
        return profiling.cell_counts(written_df).selectExpr(
            f"'{name}' AS output_name", "*"
        )

    return union_all(map_concurrently(spark, export, outputs).values())


JOBS = (feature_matrix, block_shapes, feature_profile, export_feature_files)
