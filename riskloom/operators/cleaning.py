"""Row filters and missing-value handling."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import null_if_sentinel
from riskloom.functions.sql import literal, quoted


def _replace(df: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    return df.withColumns(
        {column: F.expr(expr) for column, expr in replacements.items()}
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all columns. Spark treats NaN as greater than any other value."""
    return _replace(
        df,
        {
            column: f"nanvl({quoted(column)}, CAST(NULL AS {sql_type}))"
            for column, sql_type in df.dtypes
            if sql_type in ("double", "float")
        },
    )


def marker_to_null(df: DataFrame, columns: Collection[str], sentinel: int) -> DataFrame:
    """Replace a missing-value sentinel with null in the given columns."""
    return _replace(
        df, {column: null_if_sentinel(quoted(column), sentinel) for column in columns}
    )


def exclude_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, keeping rows where it is null."""
    return df.filter(f"{quoted(column)} IS DISTINCT FROM {literal(value)}")
