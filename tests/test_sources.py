"""Tests for input tables, CSV I/O and keyed tables."""

import json
import math
from dataclasses import replace
from datetime import UTC, datetime

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from riskloom.plans.applications import application_features
from riskloom.plans.histories import credit_card_features, pos_cash_features
from riskloom.plans.matrix import feature_matrix
from riskloom.runtime import SizeLimitExceededError, local_table
from riskloom.sources import csv_files, csv_records
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import MissingColumnsError, read_table, stream_table
from tests.rough_tables import EDGE_CASE_LEVELS
from tests.support import assert_same_rows, copy_tables, get_physical_plan, settings


def test_read_table_raises_on_missing_required_column_or_path(
    spark, tiny_dir, tmp_path
):
    data_dir = copy_tables(
        tiny_dir, tmp_path, bureau=lambda table: table.drop_columns("days_credit")
    )
    with pytest.raises(
        MissingColumnsError, match="bureau lacks the columns days_credit"
    ):
        read_table(spark, data_dir, "bureau")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "nowhere"), "bureau")


def test_stream_table_validates_required_columns_and_keeps_extra_columns(
    spark, tiny_dir, tmp_path
):
    def rename_dpd(table):
        return table.rename_columns({"sk_dpd": "Late Days"})

    data_dir = copy_tables(
        tiny_dir, tmp_path, pos_cash_balance=rename_dpd, credit_card_balance=rename_dpd
    )
    assert stream_table(spark, data_dir, "credit_card_balance").dtypes[-1] == (
        "late days",
        "int",
    )
    with pytest.raises(MissingColumnsError, match="sk_dpd"):
        stream_table(spark, data_dir, "pos_cash_balance")


def test_credit_card_block_aggregates_arbitrary_columns(spark, tmp_path):
    (tmp_path / "credit_card_balance.csv").write_text(
        "SK_ID_PREV,SK_ID_CURR,FEES,POINTS,TIER\n1,7,1.5,10,gold\n2,7,inf,NA,\n"
    )
    actual = credit_card_features(spark, str(tmp_path), str(tmp_path / "out")).first()
    assert actual == (7, math.inf, math.inf, math.inf, None, 10, 10, 10, None, 2)
    block_row = spark.read.parquet(str(tmp_path / "out" / "credit_card")).first()
    assert (block_row.cc_tier_gold_sum, block_row.cc_tier_nan_var) == (1, 0.5)


def test_csv_with_uppercase_names_matches_parquet(spark, tiny_dir, tmp_path):
    table = pq.read_table(f"{tiny_dir}/pos_cash_balance.parquet")
    uppercase_table = table.rename_columns(
        [name.upper() for name in table.column_names]
    )
    pyarrow.csv.write_csv(uppercase_table, tmp_path / "POS_CASH_balance.csv")
    assert_same_rows(
        pos_cash_features(spark, str(tmp_path)), pos_cash_features(spark, tiny_dir)
    )


def test_csv_round_trips_edge_case_values_and_column_names(spark, tmp_path):
    texts = [
        *EDGE_CASE_LEVELS,
        "a\r\nb",
        "c\rd",
        "#first",
        '"',
        "\\",
        " ",
        "\t",
        "\\N",
        None,
    ]
    numbers = [
        math.inf,
        -math.inf,
        math.nan,
        None,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    timestamp = datetime(2024, 4, 6, 14, 30, 1, 999_999, UTC)
    data = [
        (text, numbers[n % len(numbers)], n, timestamp) for n, text in enumerate(texts)
    ]
    df = local_table(spark, data, "t string, x double, n int, at timestamp")
    df = df.toDF(' a,"b" ', "c.`d`", "n", "at").coalesce(1)
    expected = [
        (
            None if text in ("", "nan", "NaN") else text,
            None if x != x else x,
            n,
            timestamp,
        )
        for text, x, n, _ in data
    ]
    path = str(tmp_path / "out")
    csv_files.write_csv(spark.range(5), path)
    stored_df = csv_files.materialize_csv(df, path)
    for actual in (stored_df, csv_files.read_csv(spark, path, {"at": "timestamp"})):
        assert actual.columns == df.columns
        assert [
            tuple(row.values()) for row in actual.sort("n").toArrow().to_pylist()
        ] == expected


@pytest.fixture(params=["128m", "7"], ids=["whole", "split"])
def read_text_as_csv(request, spark, tmp_path):
    def read(*contents: str, **dtypes: str) -> list[tuple]:
        for i, content in enumerate(contents):
            (tmp_path / f"{i}.csv").write_bytes(content.encode())
        with settings(spark, {"spark.sql.files.maxPartitionBytes": request.param}):
            return sorted(csv_files.read_csv(spark, str(tmp_path), dtypes).collect())

    return read


def test_csv_parsing_is_independent_of_line_endings_and_file_splits(read_text_as_csv):
    contents = [
        "id,k\r\n1,a\r\n2,b\n3,c\n4,d\r\n",
        "id,k\n5,b\r\n\r\n6\r\nid,k",
        '\ufeff"id","k"\n7,"x\r\n\n8,""y""\nid,k\n"\r\n9,"z\nz"',
    ]
    assert read_text_as_csv(*contents) == [
        *zip("123456", [*"abcdb", None]),
        ("7", 'x\r\n\n8,"y"\nid,k\n'),
        ("9", "z\nz"),
        ("id", "k"),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("id,k\n1,1,9\n", "more than 2 fields"),
        ('id,k\n1,"open\n2,b\n', "never closed"),
        ('id,k\n1,5" pipe,"two\nlines",7" x\n', "misplaced quote"),
        ("k,id\na,1\n", "different headers"),
        ("id,k\n1.5,a\n", "no int: 1.5"),
        ("id,k\ntwo,a\n", "no int: two"),
    ],
)
def test_rejects_malformed_csv(read_text_as_csv, content, complaint):
    with pytest.raises(Exception, match=complaint):
        read_text_as_csv("id,k\n0,fine\n", content, id="int")


def test_integer_columns_accept_zero_fractional_part(read_text_as_csv):
    actual = read_text_as_csv("a,b\n-1.0,9007199254740993.00\n", a="int", b="bigint")
    assert actual == [(-1, 9007199254740993)]


def test_field_is_cast_once_after_missing_value_check(spark, tmp_path):
    (tmp_path / "0.csv").write_text('a\n1.0\nNA\n""\n2\n')
    df = csv_files.read_csv(spark, str(tmp_path), {"a": "int"})
    plan = get_physical_plan(df)
    assert plan.count("try_cast(") == 1 and plan.index("N/A") < plan.index("try_cast(")
    assert [row.a for row in df.collect()] == [1, None, None, 2]


def test_multiline_csv_is_split_across_partitions(
    spark, tmp_path, many_slices, monkeypatch
):
    path = tmp_path / "large.csv"
    path.write_text("\n".join(["t,n", *(f'"a\nb",{n}' for n in range(500))]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = csv_files.read_csv(spark, str(path)).selectExpr(
            "*", "spark_partition_id() AS task"
        )
        totals = df.selectExpr(
            "count(1)", "sum(n)", "count(DISTINCT t)", "max(task) > min(task)"
        )
        assert totals.first() == (500, 124750, 1, True)
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 5)
    with pytest.raises(SizeLimitExceededError):
        csv_files.read_csv(spark, str(path))


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (application_features, "application_train", "flag_mobile"),
        (feature_matrix, "application_train", "flag_mobile"),
        (feature_matrix, "credit_card_balance", "amt_balance"),
    ],
)
def test_job_raises_on_missing_source_column(
    spark, tiny_dir, tmp_path, job, table, column
):
    data_dir = copy_tables(
        tiny_dir, tmp_path, **{table: lambda source: source.drop_columns(column)}
    )
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, data_dir)


def test_upsert_keeps_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "a table"), ["k"], compact_after=3)
    expected = {}
    for step in range(6):
        updates = {step: step, step // 2: step}
        table.upsert(
            local_table(spark, updates.items(), "k int, v int"), f"step-{step}"
        )
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())

    replayed_df = table.upsert(local_table(spark, [(9, 9)], "k int, v int"), "step-0")
    assert replayed_df.collect() == [(0, 0)]
    assert table.labels() == [f"step-{step}" for step in range(6)]
    assert sorted(table.rows_of("step-3").collect()) == [(1, 3), (3, 3)]
    assert sorted(spark.read.parquet(table.compact()).collect()) == sorted(
        expected.items()
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(4).selectExpr("id", "0 AS v"), "first")
    failing_df = spark.range(4).selectExpr(
        "id", "IF(id = 3, raise_error('stopped'), 1) AS v"
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, "second")
    assert table.labels() == ["first"]
    assert {row.v for row in table.read().collect()} == {0}
