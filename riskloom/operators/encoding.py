"""Categorical encoding: vocabularies, ordinal codes, one-hot indicators and group medians.

Levels are matched exactly, including case, whitespace and Unicode normalization form.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import string_columns
from riskloom.functions.sql import literal, sql_literals, lookup_expr, quoted
from riskloom.operators.quantiles import exact_quantiles
from riskloom.runtime import collect_bounded, local_table, materialize

# Placeholder level for nulls. It is always the last level in a vocabulary.
MISSING_LEVEL = "nan"

# Each level produces at least one column, so tables that exceed this limit are rejected.
MAX_LEVELS = 10_000

Vocabulary = dict[str, list[str]]


def level_expr(column: str) -> str:
    """Return SQL that casts a column to string and replaces nulls with ``MISSING_LEVEL``."""
    return f"coalesce(string({quoted(column)}), '{MISSING_LEVEL}')"


def level_conditions(vocabulary: Vocabulary) -> dict[str, str]:
    """Return ``{<column>_<level>: SQL condition}`` for every level, in indicator order."""
    conditions = {
        f"{column}_{level}": f"({level_expr(column)} = {literal(level)})"
        for column, levels in vocabulary.items()
        for level in levels
    }
    if len(conditions) < sum(map(len, vocabulary.values())):
        raise ValueError(
            "two columns give the same <column>_<level> name; rename one of them"
        )
    return conditions


def _stack_expr(column_exprs: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{literal(column)}, {expr}" for column, expr in column_exprs.items()
    )
    return f"stack({len(column_exprs)}, {pairs}) AS (column_name, category)"


def count_levels(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count observed levels in one pass, returning ``(*by, column_name, category, n_rows)``."""
    levels_df = df.selectExpr(
        *by, _stack_expr({column: level_expr(column) for column in columns})
    )
    return levels_df.groupBy(*by, "column_name", "category").agg(
        F.expr("count(1) AS n_rows")
    )


def find_unseen_levels(df: DataFrame, vocabulary: Vocabulary, key: str) -> DataFrame:
    """Return distinct ``(key, column_name, category)`` for non-null out-of-vocabulary levels."""
    unseen_exprs = {
        column: f"IF({quoted(column)} IN ({sql_literals([None, *levels])}), NULL, {quoted(column)})"
        for column, levels in vocabulary.items()
    }
    return (
        df.selectExpr(key, _stack_expr(unseen_exprs))
        .filter("category IS NOT NULL")
        .distinct()
    )


def build_vocabulary_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the output of :func:`count_levels` with a zero-based ``category_no``.

    The missing level is always included.
    """
    missing_levels_df = local_table(
        df.sparkSession,
        [(column, MISSING_LEVEL, 0) for column in columns],
        "column_name string, category string, n_rows bigint",
    )
    window = f"PARTITION BY column_name ORDER BY category = '{MISSING_LEVEL}', category"
    return (
        count_levels(df, columns)
        .union(missing_levels_df)
        .groupBy("column_name", "category")
        .agg(F.expr("sum(n_rows) AS n_rows"))
        .selectExpr(
            "column_name",
            "category",
            f"row_number() OVER ({window}) - 1 AS category_no",
            "n_rows",
        )
    )


def fit_vocabulary(
    df: DataFrame, columns: Sequence[str] | None = None, max_levels: int = MAX_LEVELS
) -> Vocabulary:
    """Collect each column's levels in code point order, followed by the missing level.

    By default, all string columns are treated as categorical.
    """
    columns = string_columns(df) if columns is None else columns
    if not columns:
        return {}
    level_counts = collect_bounded(
        count_levels(df, columns), max_levels, "category levels"
    )
    vocabulary = {column: [] for column in columns}
    for column, level, _ in sorted(level_counts):
        if level != MISSING_LEVEL:
            vocabulary[column].append(level)
    return {column: [*levels, MISSING_LEVEL] for column, levels in vocabulary.items()}


def fit_codes(
    df: DataFrame, columns: Sequence[str], order: str, max_levels: int = MAX_LEVELS
) -> Vocabulary:
    """Collect each column's non-null levels by first appearance when sorted by ``order``."""
    first_seen_df = (
        df.selectExpr(
            quoted(order), _stack_expr({column: quoted(column) for column in columns})
        )
        .filter("category IS NOT NULL")
        .groupBy("column_name", "category")
        .agg(F.expr(f"min({quoted(order)}) AS first"))
        .select("first", "column_name", "category")
    )
    codes = {column: [] for column in columns}
    for _, column, level in sorted(
        collect_bounded(first_seen_df, max_levels, "category levels")
    ):
        codes[column].append(level)
    return codes


def fit_medians(
    df: DataFrame, category_col: str, value_col: str, max_levels: int = MAX_LEVELS
) -> dict[str, float]:
    """Compute the exact median of ``value_col`` for each non-null level that has values."""
    medians_df = exact_quantiles(df, [category_col], value_col, {"median": 0.5})
    return dict(sorted(collect_bounded(medians_df, max_levels, "category levels")))


def with_group_median(
    df: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the exact median of each row's group, with no limit on the number of groups.

    The medians are materialized before the join so that Spark can broadcast them if they are small,
    or split skewed partitions otherwise.
    """
    medians_df = materialize(
        exact_quantiles(df, [group_col], value_col, {output_col: 0.5}), "medians"
    )
    return df.join(medians_df, group_col, "left")


def ordinal_code(column: str, levels: Sequence[str]) -> str:
    """Return SQL for the index of a row's level in ``levels``, or -1 if it is null or unseen."""
    level_to_index = {level: index for index, level in enumerate(levels)}
    return f"coalesce({lookup_expr(quoted(column), level_to_index)}, -1)"


def indicators(vocabulary: Vocabulary) -> dict[str, str]:
    """Return ``{feature: SQL}`` for the one-hot indicators. Unseen levels encode as all zeros."""
    return {
        name: f"int({condition})"
        for name, condition in level_conditions(vocabulary).items()
    }


def indicator_index_exprs(vocabulary: Vocabulary) -> dict[str, str]:
    """Return SQL for the index of each column's active indicator in the full one-hot vector."""
    index_exprs, offset = {}, 0
    for column, levels in vocabulary.items():
        level_to_index = {level: index for index, level in enumerate(levels, offset)}
        index_exprs[column] = lookup_expr(level_expr(column), level_to_index)
        offset += len(levels)
    return index_exprs


def indicator_name_expr(column: str, levels: Sequence[str]) -> str:
    """Return SQL for the name of the active indicator, or null for an unseen level."""
    return lookup_expr(
        level_expr(column), {level: f"{column}_{level}" for level in levels}
    )


@dataclass(frozen=True)
class CategoricalEncoding:
    """Fitted encodings for a table's categorical columns, used to encode new rows consistently."""

    vocabulary: Vocabulary = field(default_factory=dict)
    codes: Vocabulary = field(default_factory=dict)
    medians: dict[str, dict[str, float]] = field(default_factory=dict)

    def median(self, column: str) -> str:
        """Return SQL for the fitted median of a row's level, or null for null and unseen levels."""
        return f"double({lookup_expr(quoted(column), self.medians[column])})"
