"""Application feature block: cleaned columns, engineered features and categorical encodings."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import (
    as_features,
    filter_names,
    feature_columns,
    string_columns,
)
from riskloom.functions.numeric import ratio
from riskloom.functions.sql import literal, sql_literals, alias_exprs, quoted
from riskloom.operators import encoding
from riskloom.operators.cleaning import exclude_value, marker_to_null, nan_to_null
from riskloom.operators.encoding import CategoricalEncoding
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.operators.rowwise import RowSpec, with_row_statistics
from riskloom.runtime import prepare_output_folder, run_concurrently, spread, store
from riskloom.sources.encodings import load_encodings, save_encodings
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATIONS,
    LABEL,
    MISSING_DATE_SENTINEL,
    SCHEMAS,
)
from riskloom.sources.tables import read_table

EMPLOYER = "organization_type"
INCOME = "amt_income_total"
EMPLOYER_INCOME = "new_inc_by_org"

# Binary or near-binary categorical columns, which are label encoded rather than one-hot encoded.
LABEL_ENCODED_COLUMNS = ("code_gender", "flag_own_car", "flag_own_realty")

# The only document flag kept as a feature; the rest are used only for the row-wise kurtosis.
RETAINED_DOCUMENT_FLAG = "flag_document_3"

# Columns required when reporting the sum of contact flags.
CONTACT_FLAGS = ("flag_mobile", "flag_landline", "flag_email", "flag_guarantor")

# Affordability and age ratios as (numerator, denominator, denominator offset).
RATIOS = {
    "new_annuity_to_income_ratio": ("amt_annuity", "amt_income_total", 1),
    "new_birth_to_employ_ratio": ("days_birth", "days_employed", 1),
    "new_car_to_birth_ratio": ("own_car_age", "days_birth", 0),
    "new_car_to_employ_ratio": ("own_car_age", "days_employed", 0),
    "new_credit_to_annuity_ratio": ("amt_credit", "amt_annuity", 0),
    "new_credit_to_goods_ratio": ("amt_credit", "amt_goods_price", 0),
    "new_credit_to_income_ratio": ("amt_credit", "amt_income_total", 0),
    "new_employ_to_birth_ratio": ("days_employed", "days_birth", 0),
    "new_employ_to_birth_18_ratio": ("days_employed", "days_birth", 18 * 365),
    "new_inc_per_chld": ("amt_income_total", "cnt_children", 1),
    "new_income_credit_perc": ("amt_income_total", "amt_credit", 0),
    "new_income_per_person": ("amt_income_total", "cnt_fam_members", 0),
    "new_income_to_annuity_ratio": ("amt_income_total", "amt_annuity", 1),
    "new_payment_rate": ("amt_annuity", "amt_credit", 0),
    "new_phone_to_birth_ratio": ("days_last_phone_change", "days_birth", 0),
    "new_phone_to_employed_ratio": ("days_last_phone_change", "days_employed", 0),
}

# External credit scores and their row-wise statistics.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
SCORE_STATISTICS = {
    f"new_ext_sources_{stat}": (stat, EXTERNAL_SCORES)
    for stat in ("geo", "mad", "max", "mean", "median", "min", "prod", "std")
}


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw applications table."""
    return read_table(spark, data_dir, APPLICATIONS)


def filter_eligible(df: DataFrame) -> DataFrame:
    """Return applications eligible for modelling, excluding the gender placeholder XNA."""
    return exclude_value(df, "code_gender", "XNA")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Return applicants with a non-null label."""
    return df.filter(f"{LABEL} IS NOT NULL")


def unlabelled(df: DataFrame) -> DataFrame:
    """Return new applicants, which have no label yet."""
    return df.filter(f"{LABEL} IS NULL")


def clean_applications(df: DataFrame) -> DataFrame:
    """Replace NaN and the "never employed" sentinel with null."""
    return marker_to_null(nan_to_null(df), ["days_employed"], MISSING_DATE_SENTINEL)


def document_flags(df: DataFrame) -> list[str]:
    """Return the names of the flag columns for submitted documents."""
    return filter_names(feature_columns(df), "flag_doc")


def contact_flags(df: DataFrame) -> list[str]:
    """Return the names of the numeric, non-document flags, which indicate contact methods."""
    return filter_names(feature_columns(df), "flag_", but_not=("flag_doc", "_flag_"))


def indicator_categories(df: DataFrame) -> list[str]:
    """Return the names of the categorical columns to one-hot encode."""
    return string_columns(df, without=LABEL_ENCODED_COLUMNS)


def _with_ratios(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *alias_exprs({name: ratio(*args) for name, args in RATIOS.items()})
    )


def _flag_statistics(df: DataFrame) -> RowSpec:
    return {
        "new_doc_ind_kurt": ("kurt", document_flags(df)),
        "new_live_ind_sum": ("sum", contact_flags(df)),
    }


def fit_encoding(applications: DataFrame) -> CategoricalEncoding:
    """Fit ordinal codes, the one-hot vocabulary and median incomes on eligible applications."""
    df = filter_eligible(applications)
    codes, vocabulary, medians = run_concurrently(
        df.sparkSession,
        lambda: encoding.fit_codes(df, LABEL_ENCODED_COLUMNS, order=APPLICANT),
        lambda: encoding.fit_vocabulary(df, indicator_categories(df)),
        lambda: encoding.fit_medians(df, EMPLOYER, INCOME),
    )
    return CategoricalEncoding(vocabulary, codes, {EMPLOYER: medians})


def build_application_block(
    applications: DataFrame, encoder: CategoricalEncoding
) -> DataFrame:
    """Build one numeric feature row per eligible applicant.

    The output has source columns, 27 engineered features and one-hot indicators. This is a
    narrow transformation, so it needs no shuffle and supports streaming DataFrames.
    """
    df = filter_eligible(applications)
    replaced_columns = {*encoder.vocabulary, *document_flags(df)} - {
        RETAINED_DOCUMENT_FLAG
    }
    row_spec = SCORE_STATISTICS | _flag_statistics(df)
    derived_columns = sorted([*RATIOS, *row_spec, EMPLOYER_INCOME])
    features = {
        name: quoted(name)
        for name in [*df.columns, *derived_columns]
        if name not in replaced_columns
    }
    features |= {
        name: encoding.ordinal_code(name, codes)
        for name, codes in encoder.codes.items()
    }
    features[EMPLOYER_INCOME] = encoder.median(EMPLOYER)
    features |= encoding.indicators(encoder.vocabulary)
    engineered_df = _with_ratios(with_row_statistics(clean_applications(df), row_spec))
    return engineered_df.select(as_features(features))


def application_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature block to ``application`` and return it without the one-hot columns.

    The output includes every numeric column in the table schema, so all of them are required.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    numeric_columns = [
        name
        for name, dtype in SCHEMAS[APPLICATIONS].types().items()
        if dtype != "string"
    ]
    applications = read_table(spark, data_dir, APPLICATIONS, needs=numeric_columns)
    encoder = fit_encoding(applications)
    block = build_application_block(spread(applications, APPLICANT), encoder)
    block = store(block, f"{out_dir}/application")
    column_by_feature = feature_columns(block)
    return block.drop(
        *(column_by_feature[name] for name in encoding.indicators(encoder.vocabulary))
    )


def applicant_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 16 affordability and age ratios for each application."""
    return _with_ratios(clean_applications(read_applications(spark, data_dir))).select(
        APPLICANT, *RATIOS
    )


def external_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight row-wise statistics over each application's non-missing external scores."""
    df = with_row_statistics(read_applications(spark, data_dir), SCORE_STATISTICS)
    return df.select(APPLICANT, *SCORE_STATISTICS)


def flag_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the kurtosis of document flags and the sum of contact flags per application."""
    df = spread(
        read_table(spark, data_dir, APPLICATIONS, needs=CONTACT_FLAGS), APPLICANT
    )
    row_spec = _flag_statistics(df)
    return with_row_statistics(df, row_spec).select(APPLICANT, *row_spec)


def ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encode gender, car and home ownership from 0 in first-seen order; null becomes -1."""
    df = filter_eligible(read_applications(spark, data_dir))
    codes = encoding.fit_codes(df, LABEL_ENCODED_COLUMNS, order=APPLICANT)
    exprs = {
        name: encoding.ordinal_code(name, levels) for name, levels in codes.items()
    }
    return df.selectExpr(APPLICANT, *alias_exprs(exprs))


def one_hot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one-hot ``indicators`` and return the active one per applicant and source column."""
    out_dir = prepare_output_folder(spark, out_dir)
    df = filter_eligible(read_applications(spark, data_dir))
    vocabulary = encoding.fit_vocabulary(df, indicator_categories(df))
    indicators = encoding.indicators(vocabulary)
    store(df.select(APPLICANT, *as_features(indicators)), f"{out_dir}/indicators")
    index_exprs = encoding.indicator_index_exprs(vocabulary)
    stack_args = ", ".join(
        f"{literal(column)}, {expr}" for column, expr in index_exprs.items()
    )
    long_df = df.selectExpr(
        APPLICANT, f"stack({len(index_exprs)}, {stack_args}) AS (column_name, slot)"
    )
    name_expr = f"array({sql_literals(indicators)})[slot] AS feature"
    return long_df.selectExpr(APPLICANT, "column_name", name_expr, "slot")


def group_median_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each applicant's employer type as that group's exact median income."""
    df = filter_eligible(read_applications(spark, data_dir))
    encoded_df = encoding.with_group_median(df, EMPLOYER, INCOME, EMPLOYER_INCOME)
    return encoded_df.select(APPLICANT, EMPLOYER, EMPLOYER_INCOME)


def approx_median_income(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median income per employer type in a single pass."""
    df = filter_eligible(read_applications(spark, data_dir)).filter(
        f"{EMPLOYER} IS NOT NULL"
    )
    return approximate_quantiles(df, [EMPLOYER], INCOME, [0.5], rank_error).selectExpr(
        EMPLOYER, "n_values AS n_incomes", "get(estimates, 0) AS median_income"
    )


def encode_new_applicants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit ``encodings`` on labelled applicants, save them, and apply them to unlabelled ones.

    Levels unseen during fitting get code -1, no active indicator and a null median.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    df = filter_eligible(read_applications(spark, data_dir))
    save_encodings(spark, out_dir, {APPLICATIONS: fit_encoding(filter_labelled(df))})
    encoder = load_encodings(spark, out_dir)[APPLICATIONS]
    exprs = {
        name: encoding.ordinal_code(name, levels)
        for name, levels in encoder.codes.items()
    }
    for name, levels in encoder.vocabulary.items():
        exprs[f"{name}_indicator"] = encoding.indicator_name_expr(name, levels)
    exprs[EMPLOYER_INCOME] = encoder.median(EMPLOYER)
    return unlabelled(df).selectExpr(APPLICANT, *alias_exprs(exprs))


JOBS = (
    application_features,
    applicant_ratios,
    external_score_stats,
    flag_summaries,
    ordinal_codes,
    one_hot,
    group_median_encode,
    approx_median_income,
    encode_new_applicants,
)
