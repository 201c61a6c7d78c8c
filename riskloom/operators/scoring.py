"""Tree model inference: add log-odds and SHAP attributions as new columns.

Each operator maps over Arrow batches without a shuffle and supports streaming DataFrames. Only
features used in tree splits are sent from the JVM to Python workers. Features absent from the
input are treated as missing values.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr

from riskloom.functions.batches import (
    split_by_feature,
    iter_chunks,
    to_lists,
    to_matrix,
)
from riskloom.functions.names import feature_array_expr
from riskloom.functions.numeric import sigmoid
from riskloom.functions.trees import (
    Models,
    attributions,
    flatten,
    log_odds,
    unflatten,
    used_features,
)


def broadcast_models(df: DataFrame, models: Models) -> Broadcast:
    """Broadcast models to the executors as flat arrays. Model size is validated at load time."""
    return df.sparkSession.sparkContext.broadcast(flatten(models))


def with_log_odds(df: DataFrame, models: Models, fold: str = "fold") -> DataFrame:
    """Add ``log_odds`` and ``probability``. The SQL expression ``fold`` selects a row's model."""
    scores = _apply_by_fold(df, models, fold, 1, log_odds)
    scored_df = df.withColumn("log_odds", scores[0])
    return scored_df.selectExpr("*", f"{sigmoid('log_odds')} AS probability")


def with_attributions(
    df: DataFrame, models: Models, features: Sequence[str], fold: str = "fold"
) -> DataFrame:
    """Add ``attributions``: an array with the Tree SHAP value, in log-odds, of each feature."""
    explain_fn = partial(attributions, features=list(features))
    return df.withColumn(
        "attributions", _apply_by_fold(df, models, fold, len(features), explain_fn)
    )


def with_mean_probability(df: DataFrame, models: Models) -> DataFrame:
    """Add the mean ``probability``, ``min_probability`` and ``max_probability`` across models."""
    features = used_features(*models.values())
    models_bc = broadcast_models(df, models)

    def score_all_models(matrix: np.ndarray, _: np.ndarray) -> np.ndarray:
        values = split_by_feature(matrix, features)
        fold_models = (
            unflatten(*flat_model) for flat_model in models_bc.value.values()
        )
        return np.column_stack(
            [log_odds(model, values, len(matrix)) for model in fold_models]
        )

    prob_exprs = [sigmoid(f"_log_odds[{i}]") for i in range(len(models))]
    return (
        df.withColumn(
            "_log_odds",
            _apply_in_batches(df, features, "0", len(models), score_all_models),
        )
        .selectExpr(
            "*",
            f"({' + '.join(prob_exprs)}) / {len(prob_exprs)} AS probability",
            f"least({', '.join(prob_exprs)}, NULL) AS min_probability",
            f"greatest({', '.join(prob_exprs)}, NULL) AS max_probability",
        )
        .drop("_log_odds")
    )


def _apply_by_fold(
    df: DataFrame, models: Models, fold: str, n_outputs: int, model_fn: Callable
) -> Column:
    features = used_features(*models.values())
    models_bc = broadcast_models(df, models)

    def apply_fold_models(matrix: np.ndarray, folds: np.ndarray) -> np.ndarray:
        results = np.empty((len(matrix), n_outputs))
        for fold_id in np.unique(folds):
            indices = np.flatnonzero(folds == fold_id)
            model = unflatten(*models_bc.value[fold_id])
            fold_output = model_fn(
                model, split_by_feature(matrix[indices], features), len(indices)
            )
            results[indices] = fold_output.reshape(len(indices), n_outputs)
        return results

    return _apply_in_batches(df, features, fold, n_outputs, apply_fold_models)


def _apply_in_batches(
    df: DataFrame, features: list[str], fold: str, n_outputs: int, batch_fn: Callable
) -> Column:
    """Build an array column of ``n_outputs`` values per row from ``batch_fn(matrix, folds)``."""

    @arrow_udf("array<double>")
    def apply_trees(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for values, folds in iter_chunks(batches, len(features) + n_outputs):
            yield to_lists(batch_fn(to_matrix(values, len(features)), folds.to_numpy()))

    return apply_trees(expr(feature_array_expr(df, features)), expr(fold))
