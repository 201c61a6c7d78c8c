"""AUC and ROC curves for DataFrames with a non-null ``score`` and a boolean ``positive``.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counting as half. It is null unless both classes are present. Equal scores are aggregated before
any shuffle and then ranked in range slices, so large groups and frequent scores do not cause skew.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from riskloom.functions.sql import columns, sql_literals
from riskloom.operators.ordering import (
    SLICE,
    over,
    assign_range_slices,
    materialize_slices,
    with_running_totals,
)
from riskloom.operators.quantiles import approximate_quantiles
from riskloom.runtime import local_table, materialize

# Sentinel fold number for all folds pooled together.
POOLED_FOLD = 0


def _class_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    count_aggs = columns(
        positives="count_if(positive)", negatives="count_if(NOT positive)"
    )
    return scored_df.groupBy(*group_cols, "score").agg(*count_aggs)


def _with_concordant_pairs(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add ``wins``, the concordant pair count for each score, as a double to avoid overflow."""
    negatives_below = f"sum(negatives) {over(group_cols, ['score'])} - negatives / 2"
    return counts_df.selectExpr("*", f"positives * ({negatives_below}) AS wins")


def auc_from_slices(slice_totals_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute AUC from each score slice's ``positives``, ``negatives`` and within-slice ``wins``."""
    negatives_below = f"sum(negatives) {over(group_cols, [SLICE])} - negatives"
    return (
        slice_totals_df.selectExpr(
            "*", f"wins + double(positives) * ({negatives_below}) AS all_wins"
        )
        .groupBy(*group_cols)
        .agg(
            expr("sum(positives) AS n_positive"),
            expr("sum(negatives) AS n_negative"),
            expr(
                "try_divide(sum(all_wins), double(sum(positives)) * sum(negatives)) AS auc"
            ),
        )
    )


def auc(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact AUC per group, as ``(*group_cols, n_positive, n_negative, auc)``."""
    sliced_df = assign_range_slices(
        _class_counts(scored_df, group_cols), group_cols, ["score"]
    )
    slice_aggs = columns(
        positives="sum(positives)", negatives="sum(negatives)", wins="sum(wins)"
    )
    return auc_from_slices(
        _with_concordant_pairs(sliced_df, [*group_cols, SLICE])
        .groupBy(*group_cols, SLICE)
        .agg(*slice_aggs),
        group_cols,
    )


def with_pooled_fold(scored_df: DataFrame) -> DataFrame:
    """Emit each row twice: once with its own ``fold`` and once with ``POOLED_FOLD``."""
    return scored_df.selectExpr(
        f"explode(array(fold, {POOLED_FOLD})) AS fold", "positive", "score"
    )


def fill_missing_folds(results_df: DataFrame, folds: Iterable[int]) -> DataFrame:
    """Add a row with zero counts and a null AUC for each fold missing from the results."""
    folds_df = local_table(
        results_df.sparkSession, [(fold,) for fold in folds], "fold int"
    )
    return folds_df.join(results_df, "fold", "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def fold_aucs(scored_df: DataFrame, folds: Iterable[int]) -> DataFrame:
    """Compute :func:`auc` per fold. ``is_best`` flags the highest AUC (lowest fold on ties)."""
    is_best = (
        "row_number() OVER (ORDER BY auc DESC NULLS LAST, fold) = 1 AND auc IS NOT NULL"
    )
    return fill_missing_folds(auc(scored_df, ["fold"]), folds).selectExpr(
        "*", f"{is_best} AS is_best"
    )


def best_fold(aucs_df: DataFrame) -> int:
    """Return the fold with the highest AUC, or the lowest fold on ties or if all AUCs are null."""
    return aucs_df.orderBy(desc_nulls_last("auc"), "fold").select("fold").first().fold


def auc_summary(aucs_df: DataFrame) -> DataFrame:
    """Return the pooled AUC and the mean and standard deviation of the per-fold AUCs.

    Expects AUCs computed on the output of :func:`with_pooled_fold`.
    """
    pooled_filter = f"FILTER (WHERE fold = {POOLED_FOLD})"
    per_fold_filter = f"FILTER (WHERE fold != {POOLED_FOLD})"
    return aucs_df.selectExpr(
        f"coalesce(max(n_positive) {pooled_filter}, 0) AS n_positive",
        f"coalesce(max(n_negative) {pooled_filter}, 0) AS n_negative",
        f"max(auc) {pooled_filter} AS pooled_auc",
        f"avg(auc) {per_fold_filter} AS mean_auc",
        f"stddev_pop(auc) {per_fold_filter} AS std_auc",
    )


def compute_roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the ROC points of every group that has both classes, each with the curve's ``auc``.

    Point 0 is the origin and has a null threshold. It is followed by one point per distinct score
    in descending order. Intermediate points with identical incoming and outgoing steps are dropped.
    """
    counts_df = _class_counts(scored_df, group_cols).selectExpr(
        "*", "-score AS descent"
    )
    points_df = with_running_totals(
        materialize_slices(counts_df, group_cols, ["descent"]),
        group_cols,
        ["descent"],
        {"false_positives": "negatives", "true_positives": "positives"},
        look_ahead={"next_negatives": "negatives", "next_positives": "positives"},
    )
    is_first = "false_positives = negatives AND true_positives = positives"
    matches_next_step = "negatives <=> next_negatives AND positives <=> next_positives"
    flagged_df = points_df.filter(
        "false_positives_total > 0 AND true_positives_total > 0"
    ).selectExpr(
        "*",
        "negatives * (true_positives - positives / 2) AS strip",
        f"({is_first}) OR NOT ({matches_next_step}) AS kept",
    )
    sum_exprs = {"point_no": "int(kept)", "area": "strip"}
    numbered_df = with_running_totals(
        materialize(flagged_df, "roc-points"), group_cols, ["descent"], sum_exprs
    )
    point_expr = "struct(point_no, score AS threshold, false_positives, true_positives)"
    origin_expr = """struct(
        0L AS point_no, double(NULL) AS threshold, 0L AS false_positives, 0L AS true_positives)"""
    return (
        numbered_df.filter("kept")
        .selectExpr(
            *group_cols,
            f"inline(IF(point_no = 1, array({origin_expr}, {point_expr}), array({point_expr})))",
            "false_positives_total",
            "true_positives_total",
            "area_total",
        )
        .selectExpr(
            "* EXCEPT (false_positives_total, true_positives_total, area_total)",
            "false_positives / false_positives_total AS fpr",
            "true_positives / true_positives_total AS tpr",
            "area_total / (double(true_positives_total) * false_positives_total) AS auc",
        )
    )


def _approximate_class_counts(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Return class counts per group and score, representing each class by evenly spaced quantiles.

    Each class's approximate CDF differs from the true one by less than half the tolerance.
    """
    n_points = round(2 / tolerance)
    probabilities = [(index + 0.5) / n_points for index in range(n_points)]
    quantiles_df = approximate_quantiles(
        scored_df, [*group_cols, "positive"], "score", probabilities, tolerance / 8
    )
    return (
        quantiles_df.selectExpr(
            *group_cols, "positive", "n_values", "explode(estimates) AS score"
        )
        .groupBy(*group_cols, "score")
        .agg(
            expr("count_if(positive) AS positives"),
            expr("count_if(NOT positive) AS negatives"),
            expr("max(IF(positive, n_values, 0)) AS n_positive"),
            expr("max(IF(positive, 0, n_values)) AS n_negative"),
        )
    )


def approximate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate :func:`auc` within ``tolerance`` in one pass, without sorting. Counts are exact."""
    return (
        _with_concordant_pairs(
            _approximate_class_counts(scored_df, group_cols, tolerance), group_cols
        )
        .groupBy(*group_cols)
        .agg(
            expr("max(n_positive) AS n_positive"),
            expr("max(n_negative) AS n_negative"),
            expr("try_divide(sum(wins), sum(positives) * sum(negatives)) AS auc"),
        )
    )


def approximate_roc(
    scored_df: DataFrame, group_cols: Sequence[str], n_steps: int, tolerance: float
) -> DataFrame:
    """Estimate the ROC curve within ``tolerance`` at ``n_steps + 1`` evenly spaced FPR values."""
    running_window = over(group_cols, ["descent"])
    group_window = f"OVER (PARTITION BY {', '.join(group_cols)})"
    segments_df = (
        _approximate_class_counts(scored_df, group_cols, tolerance)
        .selectExpr("*", "-score AS descent")
        .selectExpr(
            "*",
            f"sum(negatives) {running_window} AS x",
            f"sum(positives) {running_window} AS y",
            f"sum(negatives) {group_window} AS width",
            f"sum(positives) {group_window} AS height",
        )
        .selectExpr(
            *group_cols,
            f"try_divide((x - negatives) * {n_steps}, width) AS x0",
            f"try_divide(x * {n_steps}, width) AS x1",
            "try_divide(y - positives, height) AS y0",
            "try_divide(y, height) AS y1",
        )
        .dropna()
    )
    interpolated_tpr = (
        "IF(point_no = x1, y1, least(y0 + (y1 - y0) * (point_no - x0) / (x1 - x0), y1))"
    )
    return (
        segments_df.filter("ceil(x0) <= floor(x1)")
        .selectExpr("*", "explode(sequence(int(ceil(x0)), int(floor(x1)))) AS point_no")
        .groupBy(*group_cols, "point_no")
        .agg(*columns(fpr=f"point_no / {n_steps}", tpr=f"max({interpolated_tpr})"))
    )


def apply_early_stopping(
    learning_curve_df: DataFrame, patience_values: Sequence[int]
) -> DataFrame:
    """Apply early stopping to ``(fold, round_no, valid_auc)`` for each patience value.

    The first round is the initial best, and only a strictly higher AUC counts as an improvement.
    Training stops ``patience`` rounds after the best, or at the last round. Returns
    ``best_round``, ``best_auc`` and ``stopped_round``.
    """
    fold_window = "PARTITION BY fold ORDER BY round_no"
    preceding_window = f"{fold_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_improvement = (
        f"round_no = 1 OR valid_auc > max(valid_auc) OVER ({preceding_window})"
    )
    # All three columns are non-decreasing, so their minima come from the first stopping point.
    first_stop_aggs = columns(
        best_round="min(best_round)",
        best_auc="min(best_auc)",
        stopped_round="min(round_no)",
    )
    return (
        learning_curve_df.selectExpr("*", f"{is_improvement} AS improves")
        .selectExpr(
            "fold",
            "round_no",
            f"max(IF(improves, round_no, NULL)) OVER ({fold_window}) AS best_round",
            f"max(valid_auc) OVER ({fold_window}) AS best_auc",
            f"lead(round_no) OVER ({fold_window}) IS NULL AS is_last",
        )
        .selectExpr("*", f"explode(array({sql_literals(patience_values)})) AS patience")
        .filter("is_last OR round_no - best_round >= patience")
        .groupBy("fold", "patience")
        .agg(*first_stop_aggs)
    )
