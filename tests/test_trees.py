"""Tests for scoring and attributions against reference implementations on random trees."""

import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions import trees
from riskloom.functions.trees import Node
from riskloom.operators import explanation, scoring
from riskloom.runtime import local_table
from riskloom.sources.models import load_models, save_models

FEATURES = ["a", "b", "c", "d", "e"]
VALUES = [math.nan, -math.inf, -1.0, 0.0, 0.5, 1.0, math.inf]
ROWS = "id int, fold int, positive boolean, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def leaf(value: float, cover: float = 1.0) -> Node:
    return Node("", 0.0, False, -1, -1, value, cover)


def random_tree(rng: np.random.Generator, max_depth: int) -> trees.Tree:
    tree = {}

    def build_subtree(node_id: int, remaining_depth: int) -> float:
        if remaining_depth == 0 or rng.random() < 0.25:
            tree[node_id] = leaf(float(rng.normal()), float(rng.integers(1, 100)))
        else:
            children = 2 * node_id + 1, 2 * node_id + 2
            cover = sum(build_subtree(child, remaining_depth - 1) for child in children)
            feature = str(rng.choice(FEATURES))
            threshold = float(rng.integers(-1, 2))
            tree[node_id] = Node(
                feature, threshold, rng.random() < 0.5, *children, 0.0, cover
            )
        return tree[node_id].cover

    build_subtree(0, max_depth)
    return tree


def conditional_expectation(
    tree: trees.Tree, row: dict, coalition, node_id: int = 0
) -> float:
    """Return the expected tree output given the row's values for the features in `coalition`.

    Splits on other features average both branches, weighted by cover.
    """
    node = tree[node_id]
    if node.is_leaf:
        return node.leaf_value
    children = node.left_child, node.right_child
    if node.feature not in coalition:
        return (
            sum(
                conditional_expectation(tree, row, coalition, c) * tree[c].cover
                for c in children
            )
            / node.cover
        )
    value = row[node.feature]
    go_left = node.missing_left if math.isnan(value) else value <= node.threshold
    return conditional_expectation(tree, row, coalition, children[not go_left])


def reference_prediction(model: trees.Model, row: dict) -> float:
    return sum(conditional_expectation(tree, row, FEATURES) for tree in model)


def brute_force_shapley_value(model: trees.Model, row: dict, feature: str) -> float:
    other_features = [name for name in FEATURES if name != feature]
    return sum(
        (
            conditional_expectation(tree, row, {*coalition, feature})
            - conditional_expectation(tree, row, coalition)
        )
        / (len(FEATURES) * math.comb(len(other_features), size))
        for tree in model
        for size in range(len(FEATURES))
        for coalition in itertools.combinations(other_features, size)
    )


@settings(max_examples=60, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    depth=st.integers(0, 7),
    n_rows=st.sampled_from([1, 3, 100]),
)
def test_attributions_match_brute_force_shapley_values(seed, depth, n_rows):
    rng = np.random.default_rng(seed)
    model = [random_tree(rng, depth) for _ in range(2)]
    values = {name: rng.choice(VALUES, n_rows) for name in FEATURES}
    row = {name: column[0] for name, column in values.items()}

    actual = trees.attributions(model, values, n_rows, FEATURES)
    log_odds = trees.log_odds(model, values, n_rows)
    expected = [brute_force_shapley_value(model, row, name) for name in FEATURES]
    assert actual[0] == pytest.approx(expected, abs=1e-12)
    assert log_odds[0] == pytest.approx(reference_prediction(model, row))
    assert actual.sum(axis=1) + trees.expected_log_odds(model) == pytest.approx(
        log_odds, abs=1e-12
    )
    assert (
        trees.attributions(model, values, n_rows, ["c"])[:, 0] == actual[:, 2]
    ).all()


@pytest.fixture(scope="module")
def models():
    rng = np.random.default_rng(5)
    tree_counts = {1: 35, 2: 3, 3: 2}
    return {
        fold: [random_tree(rng, 3) for _ in range(n)] for fold, n in tree_counts.items()
    }


@pytest.fixture(scope="module")
def records():
    rng = np.random.default_rng(6)
    return [
        {"id": row_id, "fold": 1 + row_id % 2, "positive": rng.random() < 0.3}
        | {name: float(rng.choice(VALUES)) for name in FEATURES}
        for row_id in range(400)
    ]


@pytest.fixture(scope="module")
def rows(spark, records):
    return local_table(
        spark, [record.values() for record in records], ROWS
    ).repartition(3)


def test_each_row_is_scored_by_its_fold_model(rows, records, models):
    for row in scoring.with_log_odds(rows, models).collect():
        assert row.log_odds == pytest.approx(
            reference_prediction(models[row.fold], records[row.id])
        )


def test_missing_feature_column_is_treated_as_nan(rows, records, models):
    for row in scoring.with_mean_probability(rows.drop("a"), models).collect():
        record = records[row.id] | {"a": math.nan}
        probs = [
            1 / (1 + math.exp(-reference_prediction(model, record)))
            for model in models.values()
        ]
        assert row[-3:] == pytest.approx((np.mean(probs), min(probs), max(probs)))


def test_detects_synthetic_feature_interaction(spark):
    tree = {
        0: Node("a", 0.5, True, 1, 2, 0.0, 100),
        1: leaf(-1.0, 60),
        2: Node("d", 0.5, True, 3, 4, 0.0, 40),
        3: leaf(0.0, 30),
        4: leaf(2.0, 10),
    }
    binary_features = [
        f"double(pmod(hash(id, '{name}'), 2)) AS {name}" for name in FEATURES
    ]
    df = spark.range(600).selectExpr("id", *binary_features)
    dependence_df = explanation.dependence(df, "id", [tree], ["a", "b"])
    partners_df = explanation.find_interaction_partners(
        df, "id", dependence_df, ["a", "b"], FEATURES
    )
    interacting_feature, unused_feature = sorted(partners_df.collect())
    assert interacting_feature.partner == "d" and interacting_feature.strength > 11
    assert unused_feature == (2, "b", "a", 0)


@pytest.mark.parametrize(
    ("n_features", "kept"), [(9, 1), (29, 2), (30, 3), (70, 7), (392, 39)]
)
def test_top_feature_count_rounds_down_with_minimum_of_one(n_features, kept):
    assert explanation.top_feature_count(n_features, 0.1) == kept


def test_models_save_load_round_trip(spark, models, tmp_path):
    save_models(spark, str(tmp_path), "mine", models, FEATURES)
    assert load_models(spark, str(tmp_path), "mine") == models
    with pytest.raises(LookupError):
        load_models(spark, str(tmp_path), "other")
