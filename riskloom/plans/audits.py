"""Profile inputs before feature engineering: keys, category levels, column roles and quantiles."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.names import string_columns
from riskloom.functions.sql import sql_literals, lookup_expr
from riskloom.operators import profiling
from riskloom.operators.encoding import build_vocabulary_table
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.operators.reshaping import join_feature_names, melt, union_all
from riskloom.plans import applications
from riskloom.plans.matrix import features_of
from riskloom.runtime import spread
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATIONS,
    CREDIT,
    HISTORY_TABLES,
    LABEL,
)
from riskloom.sources.tables import read_tables


def history_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, orphan rows, key skew and duplicate rows for each history table."""
    tables = read_tables(spark, data_dir)

    def audit_table(table: str) -> DataFrame:
        parent, key = (
            ("bureau", CREDIT)
            if table == "bureau_balance"
            else (APPLICATIONS, APPLICANT)
        )
        audit_df = profiling.audit_foreign_key(tables[table], tables[parent], key)
        return audit_df.selectExpr(f"'{table}' AS table_name", "*")

    return union_all(map(audit_table, HISTORY_TABLES))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each categorical column's levels, which determine the one-hot and share columns."""
    tables = read_tables(spark, data_dir)
    tables[APPLICATIONS] = applications.filter_eligible(tables[APPLICATIONS])
    return union_all(
        build_vocabulary_table(df, string_columns(df)).selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, df in tables.items()
        if string_columns(df)
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each application column's role in the feature block and its missing value count."""
    df = applications.read_applications(spark, data_dir)
    columns_by_role = {
        "id": [APPLICANT],
        "label": [LABEL],
        "ordinal": applications.LABEL_ENCODED_COLUMNS,
        "one_hot": applications.indicator_categories(df),
        "document": applications.document_flags(df),
        "live": applications.contact_flags(df),
    }
    role_by_column = {
        name: role for role, names in columns_by_role.items() for name in names
    }
    role = f"coalesce({lookup_expr('column_name', role_by_column)}, 'numeric')"
    return profiling.missing_counts(df).selectExpr(
        "column_name",
        f"{role} AS column_role",
        f"{role} = 'document' AND column_name != '{applications.RETAINED_DOCUMENT_FLAG}' AS dropped",
        "n_missing",
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of numeric application columns in one pass."""
    df = applications.read_applications(spark, data_dir)
    features = features_of(df)
    percentiles = (5, 50, 95)
    long_df = melt(spread(df, APPLICANT), [], features)
    probabilities = [pct / 100 for pct in percentiles]
    quantiles_df = approximate_quantiles(
        long_df, ["place"], "value", probabilities, rank_error
    )
    return (
        join_feature_names(quantiles_df, features)
        .selectExpr(
            "*", f"posexplode(array({sql_literals(percentiles)})) AS (place, pct)"
        )
        .selectExpr("feature", "pct", "n_values", "get(estimates, place) AS estimate")
        .fillna(0, ["n_values"])
    )


JOBS = (history_key_audit, category_vocabulary, column_roles, approx_feature_quantiles)
