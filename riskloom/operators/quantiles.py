"""Quantiles per group: exact for groups of any size, or approximate in a single pass."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import columns, literal, sql_literals, quoted
from riskloom.operators.ordering import (
    SLICE,
    UNBOUNDED_FRAME,
    over,
    materialize_slices,
    with_running_totals,
)
from riskloom.runtime import materialize, run_concurrently

# Maximum group size to sort in a single task. Larger groups are ranked in range slices.
LARGE_GROUP_THRESHOLD = 250_000


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Compute exact quantiles per non-empty group, one column per ``{name: probability}`` entry.

    The p-quantile of n values lies at position p(n-1), interpolated linearly. Missing values and
    null group keys are skipped. Unlike Spark's ``percentile``, this never holds a whole group in
    memory.
    """
    values_df = df.selectExpr(
        *group_cols, f"{null_if_nan(quoted(value_col))} AS _value"
    ).dropna()
    quantile_aggs = {
        name: _quantile_sql(probability) for name, probability in probabilities.items()
    }
    return (
        _cumulative_value_counts(values_df, list(group_cols), large_group_threshold)
        .groupBy(*group_cols)
        .agg(*columns(**quantile_aggs))
    )


def _cumulative_value_counts(
    values_df: DataFrame, group_cols: list[str], large_group_threshold: int
) -> DataFrame:
    """Return each group's distinct values with their cumulative count (``seen``) and group size."""

    def add_cumulative_counts(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"sum(count) {over(group_cols, ['_value'])} AS seen",
            f"sum(count) {over(group_cols, ['_value'], UNBOUNDED_FRAME)} AS seen_total",
        )

    value_counts_df = values_df.groupBy(*group_cols, "_value").count()
    large_groups_df = (
        values_df.groupBy(*group_cols)
        .count()
        .filter(f"count > {large_group_threshold}")
        .select(*group_cols)
    )
    if large_groups_df.isEmpty():
        return add_cumulative_counts(value_counts_df)
    # Materialize both sides so Spark knows their sizes and can use a broadcast or skew join.
    value_counts_df, large_groups_df = run_concurrently(
        values_df.sparkSession,
        partial(materialize, value_counts_df, "tallies"),
        partial(materialize, large_groups_df, "large-groups"),
    )
    sliced_df = materialize_slices(
        value_counts_df.join(large_groups_df, group_cols, "semi"),
        group_cols,
        ["_value"],
    )
    large_cumulative_df = with_running_totals(
        sliced_df, group_cols, ["_value"], {"seen": "count"}
    ).drop(SLICE)
    return add_cumulative_counts(
        value_counts_df.join(large_groups_df, group_cols, "anti")
    ).unionByName(large_cumulative_df)


def _quantile_sql(probability: float) -> str:
    position = f"{literal(float(probability))} * (seen_total - 1)"
    lower = f"min(_value) FILTER (WHERE seen > floor({position}))"
    upper = f"min(_value) FILTER (WHERE seen > ceil({position}))"
    weight = f"max({position} - floor({position}))"
    interpolated = f"(1 - {weight}) * {lower} + {weight} * {upper}"
    return null_if_nan(f"IF({lower} = {upper}, {lower}, {interpolated})")


def approximate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
    relative_error: float,
) -> DataFrame:
    """Return each group's exact count ``n_values`` and an ``estimates`` array, one per probability.

    Each estimate is a value from the group whose rank is off by at most ``relative_error`` times
    the count. Only small sketches are shuffled, not raw values. Groups without values have null
    estimates.
    """
    value_expr = null_if_nan(quoted(value_col))
    estimates_expr = f"percentile_approx({value_expr}, array({sql_literals(probabilities)}), {round(1 / relative_error)})"
    return df.groupBy(*group_cols).agg(
        *columns(n_values=f"count({value_expr})", estimates=estimates_expr)
    )
