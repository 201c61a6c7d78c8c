"""Tests for rollups, categorical encoding and exact quantiles."""

import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import encoding, rollup
from riskloom.operators.quantiles import exact_quantiles
from riskloom.plans.bureau import (
    credit_holders,
    credit_summaries,
    to_month_counts,
    monthly_features,
)
from riskloom.runtime import SizeLimitExceededError, local_table
from riskloom.sources.encodings import load_encodings, save_encodings
from tests.rough_tables import EDGE_CASE_LEVELS
from tests.support import assert_same_rows

INF, NAN = math.inf, math.nan


def test_rollup_statistics_match_pandas(spark):
    rng = np.random.default_rng(2)
    keys = np.where(rng.random(900) < 1 / 3, 0, rng.integers(1, 400, 900))
    pdf = pd.DataFrame({"key": keys, "x": rng.choice([NAN, 0.0, 1.5, -4.0, 1e6], 900)})
    stats = ["min", "max", "mean", "median", "sum", "var", "size", "nunique"]
    df = local_table(
        spark, [*pdf.itertuples(index=False), (None, 1.0)], "key long, x double"
    )

    actual = (
        rollup.rollup(df, "key", {"x": stats}, "p")
        .toPandas()
        .set_index("key")
        .sort_index()
    )
    assert list(actual) == [f"p_x_{stat}" for stat in stats]
    np.testing.assert_allclose(
        actual, pdf.groupby("key").x.agg(stats), rtol=1e-9, atol=1e-9
    )


def test_infinities_propagate_and_undefined_results_are_null(spark):
    df = local_table(
        spark, [(1, 1.0), (1, INF), (2, INF), (2, -INF)], "key int, x double"
    )
    actual = rollup.rollup(df, "key", {"x": ["max", "mean", "sum", "var"]})
    assert sorted(actual.collect()) == [
        (1, INF, INF, INF, None),
        (2, INF, None, None, None),
    ]


def test_empty_segment_differs_from_all_null_segment(spark):
    df = local_table(spark, [(1, "open", None)], "key int, state string, x double")
    segments = {"open": "state = 'open'", "shut": "state = 'shut'"}
    features = rollup.segment_statistics(
        {"x": ["sum", "mean", "size", "nunique"]}, segments
    )
    assert rollup.aggregate(df, "key", features).first() == (
        1,
        0,
        None,
        1,
        0,
        *[None] * 4,
    )


def test_frequency_weighted_statistics_match_exploded_rows(spark):
    data = [(1, 2.0, 3), (1, 7.0, 1), (1, None, 2)]
    counts_df = local_table(spark, data, "key int, x double, n long")
    exploded_df = counts_df.selectExpr("*", "explode(sequence(1, n))")
    spec = {"x": ["min", "mean", "sum", "size"]}
    weighted_df = rollup.aggregate(
        counts_df, "key", rollup.statistics(spec, "", copies="n")
    )
    assert_same_rows(weighted_df, rollup.rollup(exploded_df, "key", spec))


def test_rejects_unknown_statistic():
    with pytest.raises(ValueError, match="skew"):
        rollup.statistics({"x": ["skew"]}, "")


def test_status_proportions_weight_credits_equally(spark):
    bureau_df = local_table(
        spark,
        [(credit_id, 9, "Active") for credit_id in (1, 2, 3)],
        "sk_id_bureau long, sk_id_curr long, credit_active string",
    )
    balance_df = local_table(
        spark,
        [
            (1, 0, "A"),
            (2, 0, "A"),
            (2, -1, "B"),
            (2, -2, "B"),
            (2, -3, "B"),
            (4, -9, "C"),
        ],
        "sk_id_bureau long, months_balance int, state string",
    )
    summaries = credit_summaries(
        to_month_counts(balance_df), encoding.fit_vocabulary(balance_df)
    )
    actual = monthly_features(credit_holders(bureau_df), summaries).first()
    assert (actual.buro_state_A_mean_mean, actual.buro_state_C_mean_mean) == (0.625, 0)
    assert (
        actual.buro_months_balance_size_mean,
        actual.buro_months_balance_size_sum,
    ) == (2.5, 5)
    assert actual.closed_months_balance_size_sum is None


@pytest.mark.parametrize("large_group", [0, 40, 10_000])
def test_quantiles_are_exact_for_any_large_group_threshold(
    spark, many_slices, large_group
):
    rng = np.random.default_rng(3)
    groups = {
        "hot": rng.normal(size=1000),
        "tied": rng.choice([0.0, -0.0, 5.0], 300),
        "pair": np.array([1.0, 2.0]),
        "single": np.array([-3.0]),
    }
    valid_rows = [(name, value) for name, values in groups.items() for value in values]
    invalid_rows = [("pair", NAN), ("pair", None), ("valueless", None), (None, 9.0)]
    df = local_table(spark, valid_rows + invalid_rows, "name string, x double")
    probabilities = {"least": 0.0, "p05": 0.05, "half": 0.5, "most": 1.0}

    actual = exact_quantiles(df, ["name"], "x", probabilities, large_group).collect()
    assert sorted(row.name for row in actual) == sorted(groups)
    for name, *quantiles in actual:
        assert quantiles == pytest.approx(
            np.quantile(groups[name], list(probabilities.values()))
        )


def test_vocabulary_is_sorted_by_code_point_with_missing_level_last(spark):
    df = local_table(
        spark, [(level,) for level in [*EDGE_CASE_LEVELS, None]], "c string"
    )
    expected = [*sorted(set(EDGE_CASE_LEVELS) - {"nan"}), "nan"]
    assert encoding.fit_vocabulary(df) == {"c": expected}
    vocabulary_rows = (
        encoding.build_vocabulary_table(df, ["c"]).orderBy("category_no").collect()
    )
    assert [row.category for row in vocabulary_rows] == expected
    assert vocabulary_rows[-1].n_rows == 2


def test_exceeding_max_levels_raises_instead_of_truncating(spark):
    with pytest.raises(SizeLimitExceededError):
        encoding.fit_vocabulary(
            spark.range(50).selectExpr("string(id) AS c"), max_levels=49
        )


def test_rejects_indicator_name_collisions():
    with pytest.raises(ValueError, match="same"):
        encoding.indicators({"a": ["b_c"], "a_b": ["c"]})


def test_ordinal_codes_follow_first_appearance_and_unseen_levels_encode_as_unknown(
    spark,
):
    train_df = local_table(
        spark, [(4, "F"), (3, None), (2, "F"), (1, "M")], "id int, c string"
    )
    ordinal_expr = encoding.ordinal_code(
        "c", encoding.fit_codes(train_df, ["c"], "id")["c"]
    )
    indicators = encoding.indicators(encoding.fit_vocabulary(train_df))
    test_df = local_table(spark, [("M",), ("F",), (None,), ("m",)], "c string")
    assert list(indicators) == ["c_F", "c_M", "c_nan"]
    assert test_df.selectExpr(ordinal_expr, *indicators.values()).collect() == [
        (0, 0, 1, 0),
        (1, 1, 0, 0),
        (-1, 0, 0, 1),
        (-1, 0, 0, 0),
    ]


def test_encodings_save_load_round_trip(spark, tmp_path):
    fitted = encoding.CategoricalEncoding(
        vocabulary={"z": EDGE_CASE_LEVELS, "a": ["nan"]},
        codes={"never_filled": []},
        medians={"z": {"Mixed": 0.1, "mixed": INF}, "a": {}},
    )
    save_encodings(
        spark,
        str(tmp_path),
        {"forms": fitted, "numbers": encoding.CategoricalEncoding()},
    )
    loaded = load_encodings(spark, str(tmp_path))
    assert loaded["forms"] == fitted and list(loaded["forms"].vocabulary) == ["z", "a"]
    assert loaded["numbers"] == encoding.CategoricalEncoding()
