"""Tests for scalar arithmetic, row statistics, feature naming and column packing."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.functions import names, numeric
from riskloom.functions.sql import literal, lookup_expr
from riskloom.operators.cleaning import exclude_value, marker_to_null, nan_to_null
from riskloom.operators.packing import join_packed_blocks, pack, unpack
from riskloom.operators.rowwise import with_row_statistics
from riskloom.runtime import local_table, store
from tests.rough_tables import EDGE_CASE_LEVELS

INF, NAN = math.inf, math.nan


def test_ratio_handles_zero_null_and_non_finite_operands(spark):
    cases = [
        (6.0, 4.0, 1.5),
        (1.0, 0.0, INF),
        (-1.0, 0.0, -INF),
        (1.0, -0.0, INF),
        (0.0, 0.0, None),
        (None, 0.0, None),
        (NAN, 0.0, None),
        (1.0, NAN, None),
        (INF, INF, None),
    ]
    df = local_table(spark, cases, "x double, y double, wanted double")
    for row in df.selectExpr("*", f"{numeric.ratio('x', 'y')} AS found").collect():
        assert row.found == row.wanted


def test_integer_ratio_does_not_truncate_or_overflow(spark):
    df = local_table(spark, [(2**30, 2**31 - 1)], "x int, y int")
    assert df.selectExpr(numeric.ratio("x", "y", offset=1)).first()[0] == 0.5


def test_positive_part_returns_zero_for_missing_values(spark):
    df = local_table(spark, [(3.0,), (-2.0,), (None,), (NAN,)], "x double")
    assert [row[0] for row in df.selectExpr(numeric.positive_part("x")).collect()] == [
        3,
        0,
        0,
        0,
    ]


def test_cleaning_preserves_null_categories_and_column_types(spark):
    cases = [("M", 9, NAN), ("XNA", 1, 1.0), (None, 10, INF)]
    df = local_table(spark, cases, "kind string, days int, amount double")
    cleaned_df = marker_to_null(
        nan_to_null(exclude_value(df, "kind", "XNA")), ["days"], 9
    )
    assert cleaned_df.dtypes == df.dtypes
    assert cleaned_df.collect() == [("M", None, None), (None, 10, INF)]


def test_literals_round_trip_through_sql_parser(spark):
    values = [*EDGE_CASE_LEVELS, 0.1 + 0.2, -INF, 5e-324, -7, None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    actual = spark.range(1).selectExpr(
        lookup_expr("'a'", {"a": 1}), lookup_expr("'b'", {"a": 1})
    )
    assert actual.first() == (1, None)


def test_row_statistics_match_pandas(spark):
    rng = np.random.default_rng(1)
    values = rng.choice([NAN, NAN, 0.0, 1.0, -2.5, 0.3, 7.25], size=(300, 6))
    pdf = pd.DataFrame(
        np.vstack([values, [NAN] * 6, [0.1] * 6]), columns=list("abcdef")
    )
    expected = {
        "min": pdf.min(axis=1),
        "max": pdf.max(axis=1),
        "mean": pdf.mean(axis=1),
        "median": pdf.apply(lambda row: row.dropna().quantile(0.5), axis=1),
        "sum": pdf.sum(axis=1),
        "prod": pdf.prod(axis=1, min_count=1),
        "std": pdf.std(axis=1),
        "mad": pdf.sub(pdf.mean(axis=1), axis=0).abs().mean(axis=1),
        "geo": np.exp(np.log(pdf.where(pdf > 0)).mean(axis=1)),
        "kurt": pdf.kurt(axis=1),
    }
    df = local_table(
        spark, pdf.to_numpy().tolist(), ", ".join(f"{c} double" for c in pdf)
    )
    actual = with_row_statistics(
        df, {stat: (stat, list(pdf)) for stat in expected}
    ).toArrow()
    for stat, column in expected.items():
        assert actual[stat].null_count == column.isna().sum(), stat
        np.testing.assert_allclose(
            actual[stat].to_numpy(), column, atol=1e-10, err_msg=stat
        )


def test_unknown_row_statistic_raises(spark):
    with pytest.raises(ValueError, match="mode"):
        with_row_statistics(spark.range(1), {"x": ("mode", ["id"])})


def test_only_colliding_features_are_renamed():
    name_mapping = names.column_names(
        ["job_Cook", "job_cook", "job_cook~2", "job_COOK", "job_a.b"]
    )
    assert list(name_mapping.values()) == [
        "job_Cook",
        "job_cook~2",
        "job_cook~2~2",
        "job_COOK~3",
        "job_a.b",
    ]


def test_pack_join_and_parquet_round_trip_preserve_names_and_types(spark, tmp_path):
    features = {f"c_{level}": f"int({i})" for i, level in enumerate(EDGE_CASE_LEVELS)}
    base_df = spark.range(2).select("id", *names.as_features(features))
    block_df = spark.range(1).selectExpr("id", "5L AS n", "0.5D AS share")
    blocks = [pack(block_df, ["id"], ["n", "share"]), pack(block_df, ["id"], [])]
    joined_df = join_packed_blocks(pack(base_df, ["id"], features), blocks, "id")
    store(unpack(joined_df), str(tmp_path / "wide"))

    written_df = spark.read.parquet(str(tmp_path / "wide"))
    assert names.feature_names(written_df, ["id"]) == [*features, "n", "share"]
    assert names.feature_names(joined_df, ["id"]) == [*features, "n", "share"]
    assert [dtype for _, dtype in written_df.dtypes[-3:]] == ["int", "bigint", "double"]
    values = tuple(range(len(features)))
    assert sorted(written_df.collect()) == [
        (0, *values, 5, 0.5),
        (1, *values, None, None),
    ]
