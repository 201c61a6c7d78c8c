"""Tests that approximate jobs match exact results within their documented error bounds."""

import math

import numpy as np
import pytest

from riskloom.definitions import load_sql_definition
from riskloom.plans import applications, audits
from tests.support import run_sql


@pytest.fixture(params=["small_dir", "rough_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(name: str, data_dir: str):
    return run_sql(load_sql_definition(name), data_dir).to_pandas()


def assert_near_rank(
    estimate, n_values, values, quantile: float, rank_error: float
) -> None:
    sorted_values = np.sort(values.dropna())
    assert n_values == len(sorted_values)
    if not n_values:
        assert estimate is None
        return
    lower_bound = sorted_values[math.ceil((quantile - rank_error) * n_values) - 1]
    upper_bound = sorted_values[
        min(math.floor((quantile + rank_error) * n_values), n_values - 1)
    ]
    assert lower_bound <= estimate <= upper_bound


def test_approx_median_income_is_within_rank_error(spark, data_dir):
    incomes = (
        run_exact_query("eligible_applications", data_dir)
        .groupby("organization_type")
        .amt_income_total
    )
    actual = applications.approx_median_income(spark, data_dir).collect()
    assert len(actual) == incomes.ngroups
    for organization_type, n_incomes, median in actual:
        assert_near_rank(
            median, n_incomes, incomes.get_group(organization_type), 0.5, 0.01
        )


def test_approx_feature_quantiles_are_within_rank_error(spark, data_dir):
    values = run_exact_query("stored_cells", data_dir).groupby("feature").value
    actual = audits.approx_feature_quantiles(spark, data_dir).collect()
    assert len(actual) == 3 * values.ngroups
    for feature, pct, n_values, estimate in actual:
        assert_near_rank(
            estimate, n_values, values.get_group(feature), pct / 100, 0.005
        )
