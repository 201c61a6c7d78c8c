"""Running totals, row numbers and top-k for groups too large for one task.

A window function sorts each group in a single task. These operators first range-partition each
group into slices by sort key. Windows run within each slice, and one summary row per slice
provides the offsets that carry totals across slices.

Sort columns are given by name and sorted ascending. Grouping columns must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from riskloom.functions.sql import columns, alias_exprs, quoted
from riskloom.runtime import materialize

SLICE = "_slice"

RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

_MAX_MERGE_ROWS = 20_000_000


def over(
    group_cols: Sequence[str], order_cols: Sequence[str], frame: str = RUNNING_FRAME
) -> str:
    """Build a SQL ``OVER`` clause. The default frame covers all rows up to the current one."""
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, group_cols))}" if group_cols else ""
    )
    return f"OVER ({partition_clause} ORDER BY {', '.join(map(quoted, order_cols))} {frame})"


def assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add a slice ID. Slices are similar in size despite group skew.

    Spark resamples the range boundaries on every evaluation, so the result must be read only
    once. Use :func:`materialize_slices` to read it more than once.
    """
    partitioned_df = df.repartitionByRange(*map(quoted, [*group_cols, *order_cols]))
    return partitioned_df.selectExpr("*", f"spark_partition_id() AS {SLICE}")


def materialize_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Materialize :func:`assign_range_slices` to a scratch table so that slice IDs are stable."""
    return materialize(assign_range_slices(df, group_cols, order_cols), "slices")


def with_running_totals(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_exprs: Mapping[str, str],
    look_ahead: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running and group totals to sliced rows for each ``{name: expression}`` in ``sum_exprs``.

    ``<name>`` is the sum over the group up to and including the row, and ``<name>_total`` is the
    sum over the whole group. Each entry of ``look_ahead`` adds a lead column with its expression's
    value in the group's next row, or null for the last row.
    """
    slice_keys = [*group_cols, SLICE]
    sort_key = f"struct({', '.join(map(quoted, order_cols))})"
    slice_aggs = {}
    cross_slice_exprs = {}
    output_exprs = {}
    for name, sum_expr in sum_exprs.items():
        slice_aggs[f"_{name}"] = f"sum({sum_expr})"
        cross_slice_exprs[f"_{name}"] = (
            f"sum(_{name}) {over(group_cols, [SLICE])} - _{name}"
        )
        cross_slice_exprs[f"{name}_total"] = (
            f"sum(_{name}) {over(group_cols, [SLICE], UNBOUNDED_FRAME)}"
        )
        output_exprs[name] = f"_{name} + sum({sum_expr}) {over(slice_keys, order_cols)}"
    for name, lead_expr in (look_ahead or {}).items():
        slice_aggs[f"_{name}"] = f"min_by({lead_expr}, {sort_key})"
        cross_slice_exprs[f"_{name}"] = f"lead(_{name}) {over(group_cols, [SLICE], '')}"
        output_exprs[name] = (
            f"lead({lead_expr}, 1, _{name}) {over(slice_keys, order_cols, '')}"
        )
    summary_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*columns(**slice_aggs))
        .selectExpr(*slice_keys, *alias_exprs(cross_slice_exprs))
    )
    return (
        sliced_df.join(summary_df, slice_keys)
        .selectExpr("*", *alias_exprs(output_exprs))
        .drop(*slice_aggs)
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based ``row_no`` within each group, and the group size as ``row_no_total``."""
    sliced_df = materialize_slices(df, group_cols, order_cols)
    return with_running_totals(sliced_df, group_cols, order_cols, {"row_no": "1"}).drop(
        SLICE
    )


def top_n_rows(df: DataFrame, order_cols: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending order, nulls last, with a 1-based ``row_no``.

    Each task keeps its local top ``n`` rows for a final merge. The number of tasks is capped so
    that the size of that merge does not depend on the size of the table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    order_clause = ", ".join(f"{quoted(name)} NULLS LAST" for name in order_cols)
    return (
        df.coalesce(max(parallelism, _MAX_MERGE_ROWS // max(n, 1)))
        .orderBy(*(asc_nulls_last(quoted(name)) for name in order_cols))
        .limit(n)
        .selectExpr(f"row_number() OVER (ORDER BY {order_clause}) AS row_no", "*")
    )


def prefilter_top_n(df: DataFrame, column: str, n: int) -> DataFrame:
    """Drop rows that cannot be among the first ``n`` when ``column`` is the leading sort key.

    The cutoff is derived from that column's value counts alone, then pushed down as a filter to
    the scan of the remaining columns.
    """
    value_counts_df = top_n_rows(df.groupBy(quoted(column)).count(), [column], n)
    flagged_df = value_counts_df.selectExpr(
        "*", f"sum(count) {over([], ['row_no'])} >= {n} AS enough"
    )
    cutoff = (
        flagged_df.filter("enough")
        .selectExpr(f"min({quoted(column)})")
        .toArrow()[0][0]
        .as_py()
    )
    return df if cutoff is None else df.filter(col(quoted(column)) <= cutoff)
