"""Model explainability: feature importances, feature rankings and SHAP attribution reports."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from riskloom.functions.names import as_features, feature_array_expr
from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import columns, sql_literals, quoted
from riskloom.functions.trees import ROOT, Model, Models, split_features, used_features
from riskloom.operators.correlations import summed_correlations
from riskloom.operators.ordering import with_row_numbers
from riskloom.operators.quantiles import exact_quantiles
from riskloom.operators.reshaping import join_feature_names
from riskloom.operators.scoring import with_attributions
from riskloom.runtime import local_table, materialize

# Differences below this threshold are treated as floating-point error.
ZERO_TOLERANCE = 1e-9

# posexplode_outer stops Spark from inferring a filter on the array, which would run models twice.
EXPLODE_ATTRIBUTIONS = "posexplode_outer(attributions) AS (place, attribution)"


def count_splits(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count the splits on each feature in a node table, as ``(fold, feature, importance)``."""
    fold_features_df = nodes_df.filter(f"tree = 1 AND node = {ROOT}").selectExpr(
        "fold", f"explode(array({sql_literals(features)})) AS feature"
    )
    split_counts_df = (
        nodes_df.filter("left_child >= 0").groupBy("fold", "feature").count()
    )
    return fold_features_df.join(
        split_counts_df, ["fold", "feature"], "left"
    ).selectExpr("fold", "feature", "coalesce(count, 0) AS importance")


def abs_attribution_stats(
    df: DataFrame, models: Models, features: Sequence[str]
) -> DataFrame:
    """Return ``n_rows``, ``mean`` and ``variance`` of absolute attributions per fold and feature.

    Folds without rows are omitted. The first of ``features`` is always included; the others are
    included only if a model uses them.
    """
    included_features = sorted({features[0], *used_features(*models.values())})
    return (
        with_attributions(df, models, included_features)
        .selectExpr("fold", EXPLODE_ATTRIBUTIONS)
        .groupBy("fold", "place")
        .agg(
            expr("count(1) AS n_rows"),
            expr("avg(abs(attribution)) AS mean"),
            expr("var_pop(abs(attribution)) AS variance"),
        )
        .selectExpr(
            "* EXCEPT (place)",
            f"array({sql_literals(included_features)})[place] AS feature",
        )
    )


def fold_importances(
    df: DataFrame, models: Models, features: Sequence[str]
) -> DataFrame:
    """Return ``(fold, feature, importance, shap_values)`` for every fold and feature, used or not.

    ``importance`` is the split count. ``shap_values`` is the mean absolute attribution over the
    rows of that ``fold``, or null if the fold is empty.
    """
    stats_df = abs_attribution_stats(df, models, features)
    split_counts = {
        fold: Counter(split_features(model)) for fold, model in models.items()
    }
    split_counts_df = local_table(
        df.sparkSession,
        [
            (fold, feature, split_counts[fold][feature])
            for fold in models
            for feature in features
        ],
        "fold int, feature string, importance bigint",
    )
    has_rows = "max(n_rows) OVER (PARTITION BY fold) > 0"
    return split_counts_df.join(stats_df, ["fold", "feature"], "left").selectExpr(
        "fold",
        "feature",
        "importance",
        f"IF({has_rows}, coalesce(mean, 0), NULL) AS shap_values",
    )


def rank_features(importances_df: DataFrame, metric_col: str, top_n: int) -> DataFrame:
    """Return ``(feature_rank, feature, mean, err)`` for the ``top_n`` features by mean over folds.

    Folds are weighted equally, and ``err`` is the sample standard deviation across folds. Ties
    are broken by feature name.
    """
    rank_expr = (
        "row_number() OVER (ORDER BY mean DESC NULLS LAST, feature) AS feature_rank"
    )
    return (
        importances_df.groupBy("feature")
        .agg(*columns(mean=f"avg({metric_col})", err=f"stddev_samp({metric_col})"))
        .orderBy(desc_nulls_last("mean"), "feature")
        .limit(top_n)
        .selectExpr(rank_expr, "*")
    )


def ranked_feature_names(ranking_df: DataFrame) -> list[str]:
    """Collect the feature names in rank order, best first."""
    return [
        feature
        for _, feature in sorted(ranking_df.select("feature_rank", "feature").collect())
    ]


def top_feature_count(n_features: int, fraction: float) -> int:
    """Return the number of features in the top ``fraction``, rounded down but at least one."""
    return max(1, int(n_features * fraction + ZERO_TOLERANCE))


def dependence(
    df: DataFrame, key: str, model: Model, ranked_features: Sequence[str]
) -> DataFrame:
    """Return ``(key, feature_rank, feature, feature_value, attribution)`` per row and feature."""
    return Explained.of(df, key, model, ranked_features).dependence(ranked_features)


@dataclass(frozen=True)
class Explained:
    """One model's ``attributions`` and the corresponding feature values (``inputs``) per ``key``."""

    table: DataFrame
    key: str
    features: list[str]

    @classmethod
    def of(
        cls, df: DataFrame, key: str, model: Model, features: Sequence[str]
    ) -> "Explained":
        """Build the attributions lazily; they are recomputed on every use."""
        attributions_df = with_attributions(df, {1: model}, features, fold="1")
        inputs_expr = f"{feature_array_expr(df, features)} AS inputs"
        return cls(
            attributions_df.selectExpr(key, "attributions", inputs_expr),
            key,
            list(features),
        )

    def stored(self) -> "Explained":
        """Return a materialized copy that can be reused without recomputing the attributions."""
        return replace(self, table=materialize(self.table, "attributions"))

    def ranking(self, top_n: int) -> DataFrame:
        """Rank features by mean absolute attribution over all rows; see :func:`rank_features`."""
        grouped = self.table.selectExpr(EXPLODE_ATTRIBUTIONS).groupBy("place")
        means_df = join_feature_names(
            grouped.agg(*columns(size="avg(abs(attribution))")), self.features
        )
        return rank_features(means_df, "size", top_n)

    def dependence(self, ranked_features: Sequence[str]) -> DataFrame:
        """Return the :func:`dependence` table for a subset of the features."""
        indices_expr = (
            f"array({sql_literals(map(self.features.index, ranked_features))})"
        )
        return self.table.selectExpr(
            "*", f"posexplode({indices_expr}) AS (turn, place)"
        ).selectExpr(
            self.key,
            "turn + 1 AS feature_rank",
            f"array({sql_literals(ranked_features)})[turn] AS feature",
            f"{null_if_nan('inputs[place]')} AS feature_value",
            "attributions[place] AS attribution",
        )


def summarize_dependence(dependence_df: DataFrame) -> DataFrame:
    """Compute exact quantiles of the attributions and feature values per ``feature_rank``.

    Expects a materialized :func:`dependence` table.
    """
    unpivoted_df = dependence_df.selectExpr(
        "feature_rank",
        "stack(2, true, attribution, false, feature_value) AS (is_shap, number)",
    )
    probabilities = {"min": 0.0, "p05": 0.05, "median": 0.5, "p95": 0.95, "max": 1.0}
    return (
        exact_quantiles(
            unpivoted_df, ["feature_rank", "is_shap"], "number", probabilities
        )
        .groupBy("feature_rank")
        .agg(
            expr("max(min) FILTER (WHERE is_shap) AS shap_min"),
            expr("max(median) FILTER (WHERE is_shap) AS shap_median"),
            expr("max(max) FILTER (WHERE is_shap) AS shap_max"),
            expr("max(p05) FILTER (WHERE NOT is_shap) AS value_p05"),
            expr("max(p95) FILTER (WHERE NOT is_shap) AS value_p95"),
        )
    )


def find_interaction_partners(
    df: DataFrame,
    key: str,
    dependence_df: DataFrame,
    ranked_features: Sequence[str],
    features: Sequence[str],
) -> DataFrame:
    """Return ``(feature_rank, feature, partner, strength)`` per :func:`dependence` table feature.

    Rows with nearly the same value of a feature differ in its attribution only through other
    features. Rows are therefore binned by feature value, and a candidate's strength is its
    absolute correlation with the attribution, summed over the bins. Ties are broken by name.
    """
    candidates_df = local_table(
        df.sparkSession,
        [
            (rank, feature, index, partner)
            for rank, feature in enumerate(ranked_features, 1)
            for index, partner in enumerate(features)
            if partner != feature
        ],
        "feature_rank int, feature string, place int, partner string",
    )
    feature_values_df = df.selectExpr(
        key, f"{feature_array_expr(df, features)} AS others"
    )
    bins_df = _bin_feature_values(dependence_df, key)
    strengths_df = summed_correlations(
        feature_values_df,
        key,
        len(features),
        bins_df,
        dependence_df.count(),
        ZERO_TOLERANCE,
    )
    return (
        candidates_df.join(strengths_df, ["feature_rank", "place"], "left")
        .fillna(0, ["strength"])
        .selectExpr("*", "max(strength) OVER (PARTITION BY feature_rank) AS strongest")
        .filter(f"strength >= strongest - {ZERO_TOLERANCE}")
        .groupBy("feature_rank", "feature")
        .agg(*columns(partner="min(partner)", strength="min_by(strength, partner)"))
    )


def _bin_feature_values(dependence_df: DataFrame, key: str) -> DataFrame:
    """Bin each feature's rows by value, nulls last. Bins hold 10% of the rows, capped at 50."""
    sortable_df = dependence_df.selectExpr(
        key,
        "feature_rank",
        "attribution",
        "feature_value IS NULL AS lacks_value",
        "coalesce(feature_value, 0) AS sort_value",
    )
    numbered_df = with_row_numbers(
        sortable_df, ["feature_rank"], ["lacks_value", "sort_value", key]
    )
    bin_expr = "(row_no - 1) DIV greatest(1, least(50, row_no_total DIV 10))"
    return numbered_df.selectExpr(
        key, "feature_rank", "attribution", f"{bin_expr} AS bin"
    )


def attribution_matrix(
    df: DataFrame, keep_cols: Sequence[str], model: Model, features: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` plus one attribution column per feature, named after the feature."""
    model_features = used_features(model)
    used_exprs = {
        feature: f"attributions[{index}]"
        for index, feature in enumerate(model_features)
    }
    all_exprs = {feature: used_exprs.get(feature, "0D") for feature in features}
    return with_attributions(df, {1: model}, model_features, fold="1").select(
        *keep_cols, *as_features(all_exprs)
    )


def summarize_attributions(
    matrix_df: DataFrame,
    keep_cols: Sequence[str],
    model: Model,
    features: Sequence[str],
) -> DataFrame:
    """Sum the positive and negative log-odds contributions per :func:`attribution_matrix` row.

    Also returns the ``top_feature`` by absolute attribution and its signed attribution. Ties are
    broken by feature name.
    """
    # Always include the first feature by name: it wins the tie-break when all attributions are 0.
    candidates = sorted({min(features), *used_features(model)})
    return (
        matrix_df.selectExpr(
            *keep_cols, f"{feature_array_expr(matrix_df, candidates)} AS parts"
        )
        .selectExpr("*", "transform(parts, part -> abs(part)) AS sizes")
        .selectExpr(
            "*", "int(array_position(sizes, array_max(sizes))) - 1 AS strongest"
        )
        .selectExpr(
            *keep_cols,
            "reduce(parts, 0D, (total, part) -> total + greatest(part, 0)) AS raising",
            "reduce(parts, 0D, (total, part) -> total + least(part, 0)) AS lowering",
            f"array({sql_literals(candidates)})[strongest] AS top_feature",
            "parts[strongest] AS top_attribution",
        )
    )


def top_reasons(df: DataFrame, key: str, models: Models, top_n: int) -> DataFrame:
    """Return up to ``top_n`` features that most increase each row's risk, averaged over models.

    Attributions are additive across trees, so the models are explained as a single ensemble.
    """
    ensemble = [tree for model in models.values() for tree in model]
    features = used_features(ensemble)
    candidates_expr = f"""transform(attributions, (total, place) ->
        named_struct('descent', -total / {len(models)}, 'place', place))"""
    return (
        with_attributions(df, {1: ensemble}, features, fold="1")
        .selectExpr(
            quoted(key),
            f"{feature_array_expr(df, features)} AS inputs",
            f"posexplode_outer(slice(sort_array({candidates_expr}), 1, {top_n})) AS (turn, reason)",
        )
        .filter(f"-reason.descent > {ZERO_TOLERANCE}")
        .selectExpr(
            quoted(key),
            "turn + 1 AS reason_no",
            f"string(array({sql_literals(features)})[reason.place]) AS feature",
            f"{null_if_nan('inputs[reason.place]')} AS feature_value",
            "-reason.descent AS attribution",
        )
    )
