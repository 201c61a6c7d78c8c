"""Tests for exact and approximate AUC and ROC curves, and for early stopping."""

import numpy as np
import pytest

from riskloom.operators import metrics
from riskloom.runtime import local_table
from tests.support import distance_to_curve, pairwise_auc

SCORED_SCHEMA = "g string, positive boolean, score double"


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(4)
    labels = rng.random(6000) < 0.2
    scores = rng.normal(size=6000) + labels
    return {
        "spread": (labels, scores),
        "one common score": (labels, np.where(rng.random(6000) < 0.5, 0.25, scores)),
        "narrow": (labels, 1 + scores * 1e-12),
        "constant": (labels[:50], np.zeros(50)),
        "extremes": ([False, True, False, True], [-np.inf, -0.0, 0.0, np.inf]),
        "one class": ([True, True], [0.1, 0.2]),
    }


@pytest.fixture(scope="module")
def scored(spark, groups):
    rows = [
        (name, bool(label), float(score))
        for name, (labels, scores) in groups.items()
        for label, score in zip(labels, scores)
    ]
    return local_table(spark, rows, SCORED_SCHEMA).repartition(5)


def test_auc_matches_pairwise_reference(many_slices, scored, groups):
    actual = {row.g: row for row in metrics.auc(scored, ["g"]).collect()}
    for name, (labels, scores) in groups.items():
        assert actual[name].auc == pytest.approx(
            pairwise_auc(labels, scores), abs=1e-12
        )
        assert actual[name][1:3] == (sum(labels), len(labels) - sum(labels))


def test_approximate_auc_is_within_tolerance(scored, groups):
    actual = {
        row.g: row for row in metrics.approximate_auc(scored, ["g"], 0.002).collect()
    }
    for name, (labels, scores) in groups.items():
        assert actual[name].auc == pytest.approx(
            pairwise_auc(labels, scores), abs=0.002
        )
        assert actual[name][1:3] == (sum(labels), len(labels) - sum(labels))


def test_approximate_roc_is_within_tolerance(many_slices, scored, groups):
    exact = metrics.compute_roc_curve(scored, ["g"]).toPandas().sort_values("point_no")
    approx = (
        metrics.approximate_roc(scored, ["g"], 100, 0.005)
        .toPandas()
        .sort_values("point_no")
    )
    assert set(approx.g) == set(exact.g) == set(groups) - {"one class"}
    for name, curve in approx.groupby("g"):
        exact_curve = exact[exact.g == name]
        assert exact_curve.auc.iloc[0] == pytest.approx(pairwise_auc(*groups[name]))
        assert curve.point_no.tolist() == list(range(101))
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        assert distance_to_curve(curve, exact_curve) <= 0.005


def test_roc_drops_only_collinear_points(spark, many_slices):
    labels = [True, True, True, False, False, False, True]
    rows = [("a", label, float(-rank)) for rank, label in enumerate(labels)]
    curve = metrics.compute_roc_curve(
        local_table(spark, rows, SCORED_SCHEMA), ["g"]
    ).orderBy("point_no")
    assert curve.select(
        "point_no", "threshold", "false_positives", "true_positives"
    ).collect() == [
        (0, None, 0, 0),
        (1, 0, 0, 1),
        (2, -2, 0, 3),
        (3, -5, 3, 3),
        (4, -6, 3, 4),
    ]


def test_folds_with_null_auc_are_reported_but_never_best(spark):
    rows = [
        (1, True, 0.5),
        (2, True, 0.9),
        (2, False, 0.1),
        (3, True, 2.0),
        (3, False, 1.0),
    ]
    scored = local_table(spark, rows, "fold int, positive boolean, score double")
    aucs = metrics.fold_aucs(scored, [1, 2, 3, 4])
    assert sorted(aucs.collect()) == [
        (1, 1, 0, None, False),
        (2, 1, 1, 1.0, True),
        (3, 1, 1, 1.0, False),
        (4, 0, 0, None, False),
    ]
    assert metrics.best_fold(aucs) == 2


def test_early_stopping_resets_patience_only_on_strict_improvement(spark):
    aucs = {1: [0.6, 0.7, 0.7, 0.65, 0.9], 2: [None] * 4}
    rows = [
        (fold, round_no, auc)
        for fold in aucs
        for round_no, auc in enumerate(aucs[fold], 1)
    ]
    curve = local_table(spark, rows, "fold int, round_no int, valid_auc double")
    assert sorted(metrics.apply_early_stopping(curve, [2, 3]).collect()) == [
        (1, 2, 2, 0.7, 4),
        (1, 3, 5, 0.9, 5),
        (2, 2, 1, None, 3),
        (2, 3, 1, None, 4),
    ]
