"""Tests that wide output tables are complete, including columns derived from category levels."""

import gzip

import pyarrow.compute as pc
import pytest

from riskloom.definitions import load_sql_definition, expand_sql_references
from riskloom.functions.names import feature_names
from riskloom.operators.reshaping import melt
from riskloom.plans import applications, matrix
from riskloom.runtime import prepare_output_folder
from riskloom.sources.csv_files import read_csv, materialize_csv
from tests.support import assert_same_rows, run_sql


def melt_features(df):
    features = feature_names(df, without=["sk_id_curr"])
    return melt(df, ["sk_id_curr"], features).drop("place")


@pytest.fixture(scope="module")
def written_matrix(spark, rough_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("matrix")
    matrix.feature_matrix(spark, rough_dir, str(out_dir))
    assert spark.read.parquet(str(out_dir / "block_shapes")).count() == 6
    return spark.read.parquet(str(out_dir / "matrix"))


def test_matrix_feature_names_and_values_match_reference_sql(written_matrix, rough_dir):
    query = (
        "SELECT sk_id_curr, feature, value FROM {joined_cells} WHERE target IS NOT NULL"
    )
    assert_same_rows(
        melt_features(written_matrix), run_sql(expand_sql_references(query), rough_dir)
    )


def test_one_hot_indicators_match_reference_sql(spark, rough_dir, tmp_path):
    applications.one_hot(spark, rough_dir, str(tmp_path))
    nonzero_df = melt_features(spark.read.parquet(str(tmp_path / "indicators"))).filter(
        "NOT value <=> 0"
    )
    expected = run_sql(load_sql_definition("one_hot"), rough_dir).select(
        ["sk_id_curr", "feature"]
    )
    assert_same_rows(nonzero_df.drop("value"), expected)


def test_export_overwrites_stale_files_and_preserves_all_data(
    spark, written_matrix, rough_dir, tmp_path
):
    prepare_output_folder(spark, str(tmp_path))
    (tmp_path / "joined").mkdir()
    # Simulate partial output from an interrupted run.
    (tmp_path / "joined" / "part-99999.csv").write_text("sk_id_curr,tar")
    summary = matrix.export_feature_files(spark, rough_dir, str(tmp_path)).toArrow()
    assert summary.num_rows == 7
    for name in summary["output_name"].to_pylist():
        contents = [
            gzip.decompress(part.read_bytes())
            for part in (tmp_path / name).glob("part-*")
        ]
        assert contents and all(
            b"sk_id_curr" in content.splitlines()[0] for content in contents
        )

    dtypes = {name.lower(): dtype for name, dtype in written_matrix.dtypes}
    joined_df = read_csv(spark, str(tmp_path / "joined"), dtypes)
    assert_same_rows(joined_df.filter("target IS NOT NULL"), written_matrix)
    (shape,) = summary.filter(pc.field("output_name") == "joined").to_pylist()
    assert (shape["n_rows"], shape["n_columns"]) == (
        joined_df.count(),
        len(joined_df.columns),
    )


@pytest.mark.parametrize(("compression", "ending"), [("gzip", ".gz"), ("none", ".csv")])
def test_csv_round_trips_with_and_without_compression(
    spark, tmp_path, compression, ending
):
    edge_case_expr = """IF(id % 3 = 0, NULL, 'a,"b"' || char(10) || id) AS note"""
    df = spark.range(0, 40, 1, 2).selectExpr("id", edge_case_expr)
    path = tmp_path / "rows"
    assert_same_rows(materialize_csv(df, str(path), compression), df)
    assert_same_rows(read_csv(spark, str(path), dict(df.dtypes)), df)
    assert {part.suffix for part in path.glob("part-*")} == {ending}
