"""Tests that corpus queries match their reference SQL definitions."""

import pytest

from riskloom.definitions import load_sql_definition
from riskloom.llm.queries import benchmark_decontamination, substring_dedup
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize("query", [substring_dedup, benchmark_decontamination])
def test_query_matches_reference_sql(spark, small_dir, query):
    assert_same_rows(
        query(spark, small_dir), run_sql(load_sql_definition(query.__name__), small_dir)
    )
