"""Tests for row numbering, top-k and running aggregates across range partitions (slices)."""

import pytest

from riskloom.operators import ordering
from riskloom.runtime import local_table


def test_skewed_group_is_split_across_slices_with_correct_running_totals(
    spark, many_slices
):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, id % 40, 0) AS g", "hash(id) AS x"
    )
    sliced_df = ordering.materialize_slices(df, ["g"], ["x"])
    assert (
        max(row["count"] for row in sliced_df.groupBy(ordering.SLICE).count().collect())
        < 750
    )

    totals_df = ordering.with_running_totals(
        sliced_df, ["g"], ["x"], {"so_far": "x"}, {"after": "x"}
    )
    actual = totals_df.toPandas().sort_values(["g", "x"])
    by_group = actual.astype({"x": "int64"}).groupby("g").x
    assert actual.so_far.tolist() == by_group.cumsum().tolist()
    assert actual.so_far_total.tolist() == by_group.transform("sum").tolist()
    assert actual.after.fillna(0).tolist() == by_group.shift(-1).fillna(0).tolist()


@pytest.mark.parametrize("count", [1, 3, 4, 6, 10])
def test_top_n_rows_keeps_ties_and_sorts_nulls_last(spark, count):
    sorted_rows = [(1, 5), (2, 1), (2, 1), (2, None), (3, 0), (None, 0), (None, 1)]
    df = local_table(spark, reversed(sorted_rows), "a int, b int").repartition(3)
    actual = ordering.top_n_rows(
        ordering.prefilter_top_n(df, "a", count), ["a", "b"], count
    )
    assert actual.collect() == [
        (row_no, *row) for row_no, row in enumerate(sorted_rows[:count], 1)
    ]
