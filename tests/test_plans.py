"""Tests that the physical plans scale to large inputs."""

import re

import pyarrow.parquet as pq
import pytest

from riskloom.cli import get_jobs
from riskloom.functions.names import feature_names
from riskloom.plans import matrix
from riskloom.sources.tables import read_tables
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def blocks(spark, tiny_dir):
    return matrix.read_blocks(spark, tiny_dir)


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange (?:hash|range)partitioning", plan))


@pytest.mark.parametrize(
    ("name", "count"),
    {
        "application": 0,
        "previous": 1,
        "pos_cash": 1,
        "credit_card": 1,
        "installment": 2,
    }.items(),
)
def test_block_scans_once_and_partially_aggregates_before_each_shuffle(
    blocks, name, count
):
    plan = get_physical_plan(blocks[name])
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, count)
    assert len(re.findall(r"Exchange .*\n[ :]*\+- HashAggregate", plan)) == count


def test_join_blocks_shuffles_only_applicants_and_uses_no_python_udfs(
    blocks, many_slices
):
    plan = get_physical_plan(matrix.join_blocks(blocks))
    block_shuffles = sum(
        count_shuffles(get_physical_plan(block.select("*")))
        for block in blocks.values()
    )
    assert count_shuffles(plan) == block_shuffles + 1
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("limit", [0, 1000])
def test_new_applicant_ids_are_broadcast_only_within_limit(
    spark, tiny_dir, monkeypatch, limit
):
    monkeypatch.setattr(matrix, "MOST_BROADCAST_IDS", limit)
    filtered = matrix.filter_new_applicants(read_tables(spark, tiny_dir))
    assert (
        "Broadcast" in get_physical_plan(filtered["installments_payments"])
    ) == bool(limit)
    join_pattern = r"BroadcastHashJoin \[sk_id_bureau.*LeftSemi"
    assert bool(
        re.search(join_pattern, get_physical_plan(filtered["bureau_balance"]))
    ) == bool(limit)


def test_unselected_features_are_pruned(blocks):
    plan = get_physical_plan(matrix.join_blocks(blocks, only=["pos_sk_dpd_max"]))
    assert "sk_dpd#" in plan and "amt_" not in plan


@pytest.mark.parametrize("name", ["ensemble_score"])
def test_scoring_runs_models_once_without_shuffle(spark, tiny_dir, name):
    plan = get_physical_plan(get_jobs()[name](spark, tiny_dir))
    assert (plan.count("ArrowEvalPython"), count_shuffles(plan)) == (1, 0)


@pytest.mark.parametrize("name", ["auc_pooled", "approx_auc", "approx_roc_curve"])
def test_metrics_run_models_once(spark, tiny_dir, name):
    plan = get_physical_plan(get_jobs()[name](spark, tiny_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Cartesian" not in plan and "NestedLoop" not in plan
