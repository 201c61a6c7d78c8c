"""Feature naming, and column selection by name or type.

Feature names contain raw category values, so two may differ only in case. Such names collide in
Spark and Parquet readers. The later feature is therefore stored as ``<name>~2``, with its exact
name in the column metadata; every other column is named after its feature.
"""

from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.sql import quoted

# Metadata key for the exact feature name, which is percent-encoded because Hadoop expands ${...}.
FEATURE_TAG = "feature"

# The array column of a packed table; see ``operators.packing``.
PACKED_COLUMN = "_features"


def _fold_case(name: str) -> str:
    # Names that Java treats as equal ignoring case fold to the same key, including dotted I.
    return name.upper().lower().replace("\N{COMBINING DOT ABOVE}", "")


def column_names(features: Iterable[str]) -> dict[str, str]:
    """Map each feature to a column name that is unique even when ignoring case."""
    seen, column_by_feature = set(), {}
    for feature in features:
        # Spark expands ${...} in SQL text, even inside quoted identifiers.
        column = base_name = feature.replace("${", "$_{")
        suffix = 1
        while _fold_case(column) in seen:
            suffix += 1
            column = f"{base_name}~{suffix}"
        seen.add(_fold_case(column))
        column_by_feature[feature] = column
    return column_by_feature


def as_features(features: Mapping[str, str]) -> list[Column]:
    """Convert ``{feature name: SQL expression}`` to aliased columns for ``select`` or ``agg``."""
    return [
        (
            expr(f"{features[feature]} AS {quoted(column)}")
            if column == feature
            else expr(features[feature]).alias(
                column, metadata={FEATURE_TAG: quote(feature)}
            )
        )
        for feature, column in column_names(features).items()
    ]


def feature_columns(df: DataFrame, without: Collection[str] = ()) -> dict[str, str]:
    """Return ``{feature name: column}`` for the numeric columns, in schema order."""
    return {
        unquote(field.metadata.get(FEATURE_TAG, "")) or field.name: field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in without
    }


def _packed_feature_names(df: DataFrame) -> list[str]:
    return (
        df.schema[PACKED_COLUMN].metadata["names"]
        if PACKED_COLUMN in df.columns
        else []
    )


def feature_names(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the feature names of a packed or unpacked table, in order."""
    return [*feature_columns(df, without), *_packed_feature_names(df)]


def feature_value_exprs(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Build a SQL expression casting each feature to double. Absent features are null."""
    exprs = {name: quoted(column) for name, column in feature_columns(df).items()}
    exprs |= {
        name: f"{PACKED_COLUMN}[{i}]"
        for i, name in enumerate(_packed_feature_names(df))
    }
    return [f"double({exprs.get(name, 'NULL')})" for name in features]


def feature_array_expr(df: DataFrame, features: Sequence[str]) -> str:
    """Build a SQL expression that assembles the features into an array of doubles."""
    if features and list(features) == _packed_feature_names(df):
        return PACKED_COLUMN
    return (
        f"CAST(array({', '.join(feature_value_exprs(df, features))}) AS array<double>)"
    )


def string_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the names of the string columns, all of which are treated as categorical."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType) and field.name not in without
    ]


def filter_names(
    names: Iterable[str], substr: str, but_not: Collection[str] = ()
) -> list[str]:
    """Return the names that contain ``substr`` and none of the substrings in ``but_not``."""
    return [
        name
        for name in names
        if substr in name and not any(part in name for part in but_not)
    ]


def is_engineered(feature: str) -> bool:
    """Return whether the name, including any category value, contains "new" (case-insensitive)."""
    return "new" in feature.lower()
