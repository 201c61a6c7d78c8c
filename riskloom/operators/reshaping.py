"""Union DataFrames and unpivot feature columns into rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.names import feature_array_expr
from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import sql_literals
from riskloom.runtime import local_table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def melt(df: DataFrame, keep_cols: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Unpivot features into ``(*keep_cols, place, feature, value)`` rows, converting NaN to null.

    Grouping by ``place``, the feature's index, summarizes any number of columns with a few
    aggregates, and each task shuffles only one row per feature.
    """
    exploded_df = df.selectExpr(
        *keep_cols, f"posexplode({feature_array_expr(df, features)}) AS (place, cell)"
    )
    name_expr = f"array({sql_literals(features)})[place] AS feature"
    return exploded_df.selectExpr(
        *keep_cols, "place", name_expr, f"{null_if_nan('cell')} AS value"
    )


def join_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the ``place`` index with the feature name. Unmatched features get a row of nulls."""
    names_df = local_table(
        df.sparkSession, enumerate(features), "place int, feature string"
    )
    return names_df.join(df, "place", "left").drop("place")
