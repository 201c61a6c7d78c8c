"""Estimate mean absolute SHAP values by adaptive sampling to a target precision."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import lookup_expr, quoted
from riskloom.functions.trees import Models
from riskloom.operators.explanation import abs_attribution_stats
from riskloom.runtime import local_table

# An estimate has converged once this many standard errors are within the tolerance.
_STANDARD_ERRORS = 5
_SAMPLE_GROWTH_FACTOR = 4
_HASH_RANGE = 1 << 40


def sampled_importances(
    df: DataFrame,
    key: str,
    models: Models,
    features: Sequence[str],
    rows_per_fold: int = 2_500,
    rel_tol: float = 0.1,
    abs_tol: float = 0.002,
) -> DataFrame:
    """Return ``(feature, mean_shap, n_rows, n_sampled)``, weighting each ``fold`` equally.

    Rows are sampled by key hash, so the sample is deterministic. It starts at about
    ``rows_per_fold`` rows per fold and grows until every estimate's margin of error is within
    the relative tolerance ``rel_tol`` or the absolute tolerance ``abs_tol``.
    """
    fold_sizes = dict(df.groupBy("fold").count().collect())
    while True:
        thresholds = {
            fold: int(min(1, rows_per_fold / size) * _HASH_RANGE)
            for fold, size in fold_sizes.items()
        }
        sample_df = df.filter(
            f"pmod(xxhash64({quoted(key)}), {_HASH_RANGE}) < {lookup_expr('fold', thresholds)}"
        )
        means, variances, sample_sizes = defaultdict(float), defaultdict(float), {}
        for row in sorted(abs_attribution_stats(sample_df, models, features).collect()):
            finite_pop_correction = 1 - row.n_rows / fold_sizes[row.fold]
            means[row.feature] += row.mean / len(fold_sizes)
            variances[row.feature] += (
                row.variance / row.n_rows * finite_pop_correction / len(fold_sizes) ** 2
            )
            sample_sizes[row.fold] = row.n_rows
        converged = all(
            _STANDARD_ERRORS * math.sqrt(variance)
            <= max(rel_tol * means[feature], abs_tol)
            for feature, variance in variances.items()
        )
        if converged and len(sample_sizes) == len(fold_sizes):
            break
        rows_per_fold *= _SAMPLE_GROWTH_FACTOR
    counts = sum(fold_sizes.values()), sum(sample_sizes.values())
    return local_table(
        df.sparkSession,
        [(feature, means[feature], *counts) for feature in features],
        "feature string, mean_shap double, n_rows bigint, n_sampled bigint",
    )
