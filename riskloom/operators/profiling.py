"""Data profiling: missing values, value ranges, referential integrity and join coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.numeric import finite_or_null, null_if_nan
from riskloom.functions.sql import columns, literal, quoted
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.reshaping import join_feature_names, melt, union_all


def profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count missing, infinite and finite values per feature, with the finite min, max and mean."""
    count_aggs = {
        "n_missing": "count(1) - count(value)",
        "n_infinite": "count(value) - count(number)",
        "n_finite": "count(number)",
    }
    stat_aggs = {
        "min_value": "min(number)",
        "max_value": "max(number)",
        "mean_value": "avg(number)",
    }
    stats_df = (
        melt(df, [], features)
        .selectExpr("place", "value", f"{finite_or_null('value')} AS number")
        .groupBy("place")
        .agg(*columns(**count_aggs, **stat_aggs))
    )
    return join_feature_names(stats_df, features).fillna(0, list(count_aggs))


def cell_counts(df: DataFrame) -> DataFrame:
    """Return one row with an all-numeric table's shape and its missing and infinite cell counts."""
    n_columns = len(df.columns)
    cast_exprs = ", ".join(f"double({quoted(name)})" for name in df.columns)
    return df.selectExpr(f"explode(array({cast_exprs})) AS cell").selectExpr(
        f"count(1) DIV {n_columns} AS n_rows",
        f"{n_columns} AS n_columns",
        f"count(1) - count({null_if_nan('cell')}) AS n_missing",
        f"count({null_if_nan('cell')}) - count({finite_or_null('cell')}) AS n_infinite",
    )


def column_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, counts, range and absolute sum, for reconciling table copies.

    Strings are measured by their length, and timestamps as seconds since the Unix epoch.
    """
    numeric_templates = {"string": "length({})", "timestamp": "unix_micros({}) / 1e6"}
    summary_exprs = []
    for name, sql_type in df.dtypes:
        value_expr = (
            f"double({numeric_templates.get(sql_type, '{}').format(quoted(name))})"
        )
        summary_exprs.append(f"""named_struct(
                'column_name', {literal(name)},
                'data_type', {literal(sql_type)},
                'n_rows', count(1),
                'n_missing', count(1) - count({quoted(name)}),
                'min_value', min({value_expr}),
                'max_value', max({value_expr}),
                'abs_sum', sum(abs({value_expr}))
            )""")
    return df.selectExpr(f"array({', '.join(summary_exprs)}) AS totals").selectExpr(
        "inline(totals)"
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return ``(column_name, n_missing)`` for every column, counting both null and NaN."""
    map_entries = ", ".join(
        f"{literal(name)}, count_if({quoted(name)} IS NULL)" for name in df.columns
    )
    counts_df = nan_to_null(df).selectExpr(f"map({map_entries}) AS found")
    return counts_df.selectExpr("explode(found) AS (column_name, n_missing)")


def audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    """Summarize a foreign key in one row: null keys, orphans, max rows per key and duplicate rows.

    Rows are aggregated by all columns and then by key, so the join key is unique on both sides.
    """
    key_counts_df = (
        child_df.groupBy(*map(quoted, child_df.columns))
        .agg(expr("count(1) AS _copies"))
        .groupBy(join_key)
        .agg(*columns(size="sum(_copies)", kinds="count(1)"))
    )
    parent_keys_df = (
        parent_df.select(join_key).distinct().selectExpr(join_key, "true AS known")
    )
    key_not_null = f"{join_key} IS NOT NULL"
    return (
        key_counts_df.join(parent_keys_df, join_key, "left")
        .selectExpr(
            "sum(size) AS n_rows",
            f"sum(size) FILTER (WHERE {join_key} IS NULL) AS n_null_keys",
            f"sum(size) FILTER (WHERE {key_not_null} AND known IS NULL) AS n_orphans",
            f"count({join_key}) AS n_keys",
            f"max(size) FILTER (WHERE {key_not_null}) AS max_rows_per_key",
            "sum(size - kinds) AS n_repeats",
        )
        .fillna(0)
    )


def block_coverage(
    root_df: DataFrame, blocks: Mapping[str, DataFrame], join_key: str
) -> DataFrame:
    """Count each block's rows, features, and matched and unmatched ``root_df`` keys.

    Only the keys are computed; column pruning removes the blocks' aggregates.
    """
    dfs = [root_df, *blocks.values()]
    key_presence_df = (
        union_all(
            df.selectExpr(join_key, f"{index} AS side") for index, df in enumerate(dfs)
        )
        .groupBy(join_key)
        .agg(
            *(
                expr(f"bool_or(side = {index}) AS in_{index}")
                for index in range(len(dfs))
            )
        )
    )
    coverage_exprs = [f"""named_struct(
            'block', {literal(name)},
            'n_rows', count_if(in_{index}),
            'n_features', {len(block_df.columns) - 1},
            'n_matched', count_if(in_0 AND in_{index}),
            'n_unmatched', count_if(in_0 AND NOT in_{index})
        )""" for index, (name, block_df) in enumerate(blocks.items(), 1)]
    return key_presence_df.selectExpr(
        f"array({', '.join(coverage_exprs)}) AS shapes"
    ).selectExpr("inline(shapes)")
