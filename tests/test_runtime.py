"""Tests for checkpoint storage, concurrency and the CLI."""

from types import SimpleNamespace

import pytest

from riskloom import cli, runtime
from tests.support import copy_tables


def make_fake_session(master: str, checkpoint_dir: str | None = None):
    return SimpleNamespace(
        conf={runtime.CHECKPOINT_SETTING: checkpoint_dir},
        sparkContext=SimpleNamespace(master=master),
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = runtime.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get(runtime.CHECKPOINT_SETTING) in path for path in df.inputFiles()
    )
    assert (
        runtime.shared_folder(make_fake_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(make_fake_session(master))


def test_local_sessions_share_one_temp_dir():
    temp_dir = runtime.shared_folder(make_fake_session("local[2]"))
    assert runtime.shared_folder(make_fake_session("local")) == temp_dir


def test_job_rejects_output_dir_containing_other_data(spark, tiny_dir, tmp_path):
    data_dir = copy_tables(tiny_dir, tmp_path)
    paths_before = sorted(tmp_path.iterdir())
    with pytest.raises(FileExistsError):
        cli.get_jobs()["capped_extract"](spark, data_dir, out_dir=data_dir)
    assert sorted(tmp_path.iterdir()) == paths_before


@pytest.mark.parametrize(("n_rows", "is_spread"), [(100, False), (400_000, True)])
def test_single_file_is_repartitioned_only_when_large(
    spark, tmp_path, n_rows, is_spread
):
    df = spark.range(n_rows).selectExpr("xxhash64(id) AS key").coalesce(1)
    stored_df = runtime.store(df, str(tmp_path / "one file"))
    has_spare_cores = spark.sparkContext.defaultParallelism > 1
    assert (runtime.spread(stored_df, "key") is not stored_df) == (
        is_spread and has_spare_cores
    )


def test_concurrent_tasks_return_results_and_propagate_errors(spark):
    assert runtime.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1]
    ) == {3: 3, 1: 1}
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cli_forwards_options_and_saves_result(spark, tiny_dir, tmp_path, capsys):
    cli.main(
        ["capped_extract", tiny_dir, "--out-dir", str(tmp_path), "--n-applicants", "7"]
    )
    assert "n_installments" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "results" / "capped_extract")).count() == 7

    audit_rows = cli.get_jobs()["history_key_audit"](spark, str(tmp_path)).collect()
    assert all(row.n_orphans == row.n_null_keys == 0 for row in audit_rows)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in cli.get_jobs())
