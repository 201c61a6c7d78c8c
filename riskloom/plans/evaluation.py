"""Scoring and evaluation of saved models.

A model set has one model per fold, and the model for fold k is evaluated on the labelled applicants
with k = 1 + (id mod number of folds). The ``basic`` and ``uncut`` sets use the raw application
columns; ``full`` uses the feature matrix.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.sql import lookup_expr
from riskloom.functions.trees import Models, used_features
from riskloom.operators import metrics
from riskloom.operators.learning_curves import learning_curves, stopping_points
from riskloom.operators.reshaping import join_feature_names, melt
from riskloom.operators.scoring import with_log_odds, with_mean_probability
from riskloom.plans.applications import (
    clean_applications,
    filter_eligible,
    filter_labelled,
    read_applications,
)
from riskloom.plans.matrix import (
    build_blocks,
    features_of,
    fit_encodings,
    join_blocks,
    filter_new_applicants,
    read_blocks,
)
from riskloom.runtime import prepare_output_folder, run_concurrently, spread, store
from riskloom.sources import score_log
from riskloom.sources.encodings import load_encodings
from riskloom.sources.models import load_models
from riskloom.sources.schemas import APPLICANT, LABEL
from riskloom.sources.tables import read_tables

# Early stopping patience: boosting rounds allowed without an improvement in holdout AUC.
PATIENCE = 300
TUNING_PATIENCE = 100

# Name of the model set that uses the feature matrix. Trained models are saved under this name.
FULL_SET = "full"

POSITIVE = f"{LABEL} = 1 AS positive"


class HoldoutSet(NamedTuple):
    """Per-fold models and labelled rows, each tagged with the ``fold`` in which it is held out."""

    rows: DataFrame
    models: Models
    features: list[str]

    def scores(self) -> DataFrame:
        """Return ``(fold, positive, score)`` for computing metrics, with log-odds as the score."""
        scored = with_log_odds(self.rows, self.models)
        return scored.selectExpr("fold", "positive", "log_odds AS score")

    def fold_aucs(self) -> DataFrame:
        """Compute the class counts and exact AUC for each fold."""
        return metrics.fold_aucs(self.scores(), self.models)


def hold_out_by_id(df: DataFrame, models: Models) -> HoldoutSet:
    """Assign labelled rows to folds by applicant id and pair them with the saved models."""
    fold_expr = f"int(1 + pmod({APPLICANT}, {len(models)})) AS fold"
    holdout_df = filter_labelled(df).selectExpr("*", fold_expr, POSITIVE)
    return HoldoutSet(holdout_df, models, features_of(df))


def load_applications_and_models(
    spark: SparkSession, data_dir: str, model_set: str
) -> tuple[DataFrame, Models]:
    """Load all raw applications and a saved model set."""
    return run_concurrently(
        spark,
        lambda: spread(read_applications(spark, data_dir), APPLICANT),
        lambda: load_models(spark, data_dir, model_set),
    )


def load_holdout_matrix(spark: SparkSession, data_dir: str) -> HoldoutSet:
    """Load the labelled matrix and the ``full`` models, computing only the features they use."""
    blocks, models = run_concurrently(
        spark,
        lambda: read_blocks(spark, data_dir),
        lambda: load_models(spark, data_dir, FULL_SET),
    )
    features = [feature for block in blocks.values() for feature in features_of(block)]
    matrix = join_blocks(blocks, only=used_features(*models.values()))
    return hold_out_by_id(matrix, models)._replace(features=features)


def load_holdout_applications(
    spark: SparkSession, data_dir: str, model_set: str = "basic"
) -> HoldoutSet:
    """Load the raw labelled applications and a saved model set as a holdout set."""
    return hold_out_by_id(*load_applications_and_models(spark, data_dir, model_set))


def ensemble_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold log-odds and probability of default for each labelled applicant."""
    holdout_df, models, _ = load_holdout_applications(spark, data_dir)
    return with_log_odds(holdout_df, models).select(
        APPLICANT, LABEL, "fold", "log_odds", "probability"
    )


def score_new_applicants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write each unlabelled applicant's mean, min and max probability across folds to ``scores``.

    Features are built from the raw tables. ``model_dir`` defaults to ``data_dir``. It may point to
    the output folder of a training job, in which case that job's encodings are also used.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    model_dir = model_dir or data_dir
    tables = read_tables(spark, data_dir)
    models, encodings, unlabelled_tables = run_concurrently(
        spark,
        lambda: load_models(spark, model_dir, FULL_SET),
        lambda: load_encodings(spark, model_dir) or fit_encodings(spark, tables),
        lambda: filter_new_applicants(tables),
    )
    matrix = join_blocks(
        build_blocks(spark, unlabelled_tables, encodings),
        only=used_features(*models.values()),
    )
    scored = with_mean_probability(matrix, models)
    scores = scored.select(
        APPLICANT, "probability", "min_probability", "max_probability"
    )
    return store(scores, f"{out_dir}/scores")


def auc_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact holdout AUC of each fold's model and flag the best fold."""
    return load_holdout_applications(spark, data_dir).fold_aucs()


def auc_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pooled out-of-fold AUC, plus the mean and spread of the per-fold AUCs."""
    scores = metrics.with_pooled_fold(
        load_holdout_applications(spark, data_dir).scores()
    )
    return metrics.auc_summary(metrics.auc(scores, ["fold"]))


def roc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve and AUC for each fold, and for all folds pooled as fold 0."""
    scores = metrics.with_pooled_fold(
        load_holdout_applications(spark, data_dir).scores()
    )
    return metrics.compute_roc_curve(scores, ["fold"])


def approx_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate the per-fold and pooled (fold 0) AUC without sorting the scores."""
    holdout = load_holdout_applications(spark, data_dir)
    aucs = metrics.approximate_auc(
        metrics.with_pooled_fold(holdout.scores()), ["fold"], tolerance
    )
    return metrics.fill_missing_folds(aucs, [metrics.POOLED_FOLD, *holdout.models])


def approx_roc_curve(
    spark: SparkSession, data_dir: str, n_steps: int = 100, tolerance: float = 0.005
) -> DataFrame:
    """Estimate the pooled ROC curve on a fixed grid, small enough to plot for any input size."""
    scores = load_holdout_applications(spark, data_dir).scores()
    pooled = scores.withColumn("fold", lit(metrics.POOLED_FOLD))
    return metrics.approximate_roc(pooled, ["fold"], n_steps, tolerance).drop("fold")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a baseline AUC for each raw numeric column, using its value as the score.

    The AUC is below 0.5 when higher values mean lower risk. Missing values are counted, not scored.
    """
    labelled_df = filter_labelled(
        clean_applications(read_applications(spark, data_dir))
    )
    features = features_of(labelled_df)
    long_df = melt(labelled_df.selectExpr("*", POSITIVE), ["positive"], features)
    aucs = metrics.auc(
        long_df.selectExpr("place", "positive", "value AS score").dropna(), ["place"]
    )
    return (
        join_feature_names(aucs, features)
        .fillna(0, ["n_positive", "n_negative"])
        .selectExpr(
            "feature",
            "n_positive",
            "n_negative",
            f"{labelled_df.count()} - n_positive - n_negative AS n_missing",
            "auc",
        )
    )


def auc_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's holdout and training AUC after every boosting round."""
    holdout_df, models, _ = load_holdout_applications(spark, data_dir)
    return learning_curves(holdout_df, models, with_training=True)


def best_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on the ``uncut`` models and return the stopping and best rounds."""
    holdout_df, models, _ = load_holdout_applications(spark, data_dir, "uncut")
    early_stops = metrics.apply_early_stopping(
        learning_curves(holdout_df, models), [TUNING_PATIENCE, PATIENCE]
    )
    return early_stops.filter("best_auc IS NOT NULL")


def score_at_best_iteration(
    spark: SparkSession, data_dir: str, patience: int = PATIENCE
) -> DataFrame:
    """Return out-of-fold probabilities with each ``uncut`` model truncated at its best round."""
    holdout_df, models, _ = load_holdout_applications(spark, data_dir, "uncut")
    early_stops = stopping_points(learning_curves(holdout_df, models), patience)
    best_rounds = {fold: stop.best_round for fold, stop in early_stops.items()}
    scored = with_log_odds(
        holdout_df, {fold: model[: best_rounds[fold]] for fold, model in models.items()}
    )
    best_round_expr = f"{lookup_expr('fold', best_rounds)} AS best_round"
    return scored.selectExpr(APPLICANT, "fold", best_round_expr, "probability")


def score_log_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the results of the models with and without history features to ``score_log``.

    Returns the two new entries, read back from the log. Existing entries are preserved.
    """
    log_path = f"{prepare_output_folder(spark, out_dir)}/score_log"

    def log_results(model_set: str, holdout: HoldoutSet) -> None:
        features = used_features(*holdout.models.values())
        score_log.append_entry(log_path, model_set, holdout.fold_aucs(), features)

    def log_basic_results() -> None:
        applications, models = load_applications_and_models(spark, data_dir, "basic")
        log_results("basic", hold_out_by_id(filter_eligible(applications), models))

    _, full_holdout = run_concurrently(
        spark, log_basic_results, lambda: load_holdout_matrix(spark, data_dir)
    )
    log_results(FULL_SET, full_holdout)
    entries = score_log.latest_entries(spark, log_path).filter(
        f"stage IN ('basic', '{FULL_SET}')"
    )
    return entries.withColumnRenamed("stage", "model_set")


JOBS = (
    ensemble_score,
    score_new_applicants,
    auc_by_fold,
    auc_pooled,
    roc_report,
    approx_auc,
    approx_roc_curve,
    single_feature_auc,
    auc_by_round,
    best_iteration,
    score_at_best_iteration,
    score_log_append,
)
