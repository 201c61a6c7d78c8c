"""Aggregate child rows into one feature row per key.

The expression builders return ``{feature name: SQL aggregate}``. Their results can be merged and
passed to :func:`aggregate`, so totals, segments and category shares need only one scan and one
shuffle. All use map-side partial aggregation, which mitigates key skew.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.names import as_features
from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import literal, quoted
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.encoding import Vocabulary, count_levels, level_conditions
from riskloom.operators.quantiles import exact_quantiles

# Statistics to compute for each column, e.g. {"amount": ["mean", "sum"]}.
Spec = Mapping[str, Sequence[str]]

ALL_ROWS = "true"


def feature_name(*parts: str) -> str:
    """Build a ``<prefix>_<column>_<statistic>`` name, skipping empty parts."""
    return "_".join(part for part in parts if part)


def spec_features(spec: Spec, prefix: str = "") -> dict[str, tuple[str, str]]:
    """Expand a spec into ``{feature name: (column, statistic)}``, preserving its order."""
    return {
        feature_name(prefix, column, stat): (column, stat)
        for column, stats in spec.items()
        for stat in stats
    }


def statistic_sql(
    column: str, stat: str, condition: str = ALL_ROWS, copies: str | None = None
) -> str:
    """Build the SQL aggregate expression for one statistic of a column.

    Supports ``min``, ``max``, ``mean``, ``sum``, ``var``, ``size`` and ``nunique``. All except
    ``size`` ignore nulls: if every value is null, ``sum`` and ``nunique`` return 0 and the rest
    return null. ``condition`` restricts the aggregate to a segment; every statistic is null for a
    key with no matching rows. ``copies`` names a column of frequency weights.
    """

    def apply_condition(expr: str) -> str:
        return expr if condition == ALL_ROWS else f"IF({condition}, {expr}, NULL)"

    source = quoted(column)
    value = apply_condition(f"double({source})")
    weight_suffix = f" * {copies}" if copies else ""
    match stat:
        case "min" | "max":
            return f"{stat}({value})"
        case "mean" if copies:
            return null_if_nan(
                f"sum({value}{weight_suffix}) / sum(IF({value} IS NULL, NULL, {copies}))"
            )
        case "mean":
            return null_if_nan(f"avg({value})")
        case "sum":
            return null_if_nan(
                f"sum({apply_condition(f'coalesce(double({source}), 0D)')}{weight_suffix})"
            )
        case "var" if not copies:
            return null_if_nan(f"var_samp({value})")
        case "size":
            return f"sum({apply_condition(copies or '1L')})"
        case "nunique":
            return f"IF(bool_or({condition}), count(DISTINCT {apply_condition(source)}), NULL)"
    raise ValueError(
        f"cannot compute '{stat}' of {column}" + (" with copies" if copies else "")
    )


def statistics(
    spec: Spec, prefix: str, condition: str = ALL_ROWS, copies: str | None = None
) -> dict[str, str]:
    """Build a :func:`statistic_sql` expression for every entry in a spec."""
    return {
        name: statistic_sql(column, stat, condition, copies)
        for name, (column, stat) in spec_features(spec, prefix).items()
    }


def segment_statistics(
    spec: Spec, segments: Mapping[str, str], copies: str | None = None
) -> dict[str, str]:
    """Build :func:`statistics` for each segment in ``{prefix: SQL condition}``."""
    features = {}
    for prefix, condition in segments.items():
        features |= statistics(spec, prefix, condition, copies)
    return features


def indicator_formulas(n_matches: str, n_rows: str) -> dict[str, str]:
    """Build SQL for the statistics of a 0/1 indicator from its match count and the row count."""
    return {
        "max": f"int({n_matches} > 0)",
        "mean": f"{n_matches} / {n_rows}",
        "sum": n_matches,
        "var": f"try_divide(double({n_matches}) * ({n_rows} - {n_matches}), double({n_rows}) * ({n_rows} - 1))",
    }


def level_statistics(
    vocabulary: Vocabulary,
    prefix: str,
    stats: Sequence[str] = ("mean",),
    copies: str = "1L",
) -> dict[str, str]:
    """Build aggregates of each level's one-hot indicator, by default its mean (share of rows)."""
    features = {}
    for level, condition in level_conditions(vocabulary).items():
        formulas = indicator_formulas(
            f"sum(IF({condition}, {copies}, 0L))", f"sum({copies})"
        )
        features |= {
            feature_name(prefix, level, stat): formulas[stat] for stat in stats
        }
    return features


def aggregate(df: DataFrame, key: str, features: Mapping[str, str]) -> DataFrame:
    """Compute the given aggregates for each non-null key, treating NaN as null."""
    valid_df = nan_to_null(df).filter(f"{quoted(key)} IS NOT NULL")
    return valid_df.groupBy(key).agg(*as_features(features))


def rollup(df: DataFrame, key: str, spec: Spec, prefix: str = "") -> DataFrame:
    """Aggregate ``df`` by ``key`` according to a spec, which may include an exact ``median``."""
    non_median_spec = {
        column: [stat for stat in stats if stat != "median"]
        for column, stats in spec.items()
    }
    features = spec_features(spec, prefix)
    median_dfs = [
        exact_quantiles(df, [key], column, {name: 0.5})
        for name, (column, stat) in features.items()
        if stat == "median"
    ]
    agg_df = aggregate(
        df, key, statistics(non_median_spec, prefix) or {"_size": "count(1)"}
    )
    return left_join_blocks(agg_df, median_dfs, key).select(key, *map(quoted, features))


def left_join_blocks(df: DataFrame, blocks: Iterable[DataFrame], key: str) -> DataFrame:
    """Left-join feature blocks, each with one row per key. Unmatched keys get null features."""
    for block in blocks:
        df = df.join(block, key, "left")
    return df


def unpivot_segments(
    df: DataFrame, id_columns: Sequence[str], spec: Spec, segments: Iterable[str]
) -> DataFrame:
    """Unpivot a wide feature block to one row per ``segment``, removing the column prefixes."""
    names = list(spec_features(spec))
    stack_rows = [
        ", ".join([literal(prefix), *map(quoted, spec_features(spec, prefix))])
        for prefix in segments
    ]
    aliases = ", ".join(["segment", *map(quoted, names)])
    return df.selectExpr(
        *id_columns, f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({aliases})"
    )


def level_shares(
    df: DataFrame, key: str, categorical_columns: Sequence[str]
) -> DataFrame:
    """Return ``(key, column_name, category, n_rows, share)`` for each key's observed levels.

    The long format needs no vocabulary. The window runs over per-level counts, not raw rows.
    """
    counts_df = count_levels(
        df.filter(f"{quoted(key)} IS NOT NULL"), categorical_columns, by=[key]
    )
    total_expr = f"sum(n_rows) OVER (PARTITION BY {quoted(key)}, column_name)"
    return counts_df.selectExpr("*", f"n_rows / {total_expr} AS share")
