"""Tests for incremental feature stores: crash recovery, idempotent reruns and late data."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, timestamp_micros

from riskloom.cli import get_jobs
from riskloom.definitions import load_sql_definition
from riskloom.operators.encoding import fit_vocabulary
from riskloom.plans.applications import build_application_block, fit_encoding
from riskloom.plans.bureau import bureau_block, read_bureau
from riskloom.plans.incremental import BureauStore, RepaymentStore
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_table, stream_table
from riskloom.streaming.features import stream_pos_cash_shares
from riskloom.streaming.sinks import CheckpointMismatchError, run
from tests.support import assert_same_rows, copy_tables, run_sql


class SimulatedCrash(Exception):
    pass


def crash_after_upsert(patch: pytest.MonkeyPatch, label_prefix: str) -> None:
    """Simulate a crash right after the first upsert whose label starts with ``label_prefix``."""
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, df, label):
        upserted_df = original_upsert(table, df, label)
        if label.startswith(label_prefix):
            raise SimulatedCrash
        return upserted_df

    patch.setattr(KeyedTable, "upsert", upsert_then_crash)


def test_merge_resumes_after_crash_and_is_idempotent(spark, rough_dir, tmp_path):
    payments = read_table(spark, rough_dir, "installments_payments")
    store = RepaymentStore(spark, str(tmp_path))
    assert store.merge(payments.filter("received_at >= '2024-01-01 00:00:00Z'")) == [
        2024
    ]
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_upsert(patch, "2021")
        store.merge(payments)

    assert store.merge(payments) == [2022, 2023]
    assert store.merge(payments) == []
    expected = run_sql(load_sql_definition("merge_installment_deliveries"), rough_dir)
    assert_same_rows(store.features(), expected)


def test_merge_rejects_new_rows_for_already_merged_year(spark, tiny_dir, tmp_path):
    payments = read_table(spark, tiny_dir, "installments_payments")
    payments_2024 = payments.filter("received_at >= '2024-01-01 00:00:00Z'")
    store = RepaymentStore(spark, str(tmp_path))
    assert store.merge(payments_2024.filter("received_at < '2024-07-01'")) == [2024]
    with pytest.raises(ValueError, match="2024 was merged with"):
        store.merge(payments_2024)


@pytest.mark.parametrize("delivery", ["max", "min"], ids=["latest", "backdated"])
def test_delivery_split_across_two_runs_matches_full_rebuild(
    spark, tiny_dir, tmp_path, delivery
):
    bureau, balance = read_bureau(spark, tiny_dir)
    (micros,) = balance.selectExpr(f"unix_micros({delivery}(received_at))").first()
    late_df = balance.filter("months_balance > -4")
    full_balance = balance.union(
        late_df.withColumn("received_at", timestamp_micros(lit(micros)))
    )
    store = BureauStore(spark, str(tmp_path))
    store.catch_up(bureau, balance)
    store.catch_up(bureau, full_balance)
    rebuilt = bureau_block(
        bureau, full_balance, fit_vocabulary(bureau), fit_vocabulary(full_balance)
    )
    assert_same_rows(store.block(), rebuilt)
    with pytest.raises(ValueError, match="no longer has"):
        store.catch_up(bureau, balance)


def test_refresh_with_new_statuses_matches_full_rebuild(spark, tiny_dir, tmp_path):
    bureau, balance = read_bureau(spark, tiny_dir)
    bureau_id, applicant_id = (
        bureau.dropna(subset="sk_id_curr").select("sk_id_bureau", "sk_id_curr").first()
    )
    # Synthetic statuses: one is unseen; the other is a case variant of a known one and sorts first.
    late_df = spark.range(1).selectExpr(
        f"{bureau_id}L AS sk_id_bureau",
        "-99 AS months_balance",
        "explode(array('disputed', 'OK')) AS month_status",
        "timestamp('2025-06-01') AS received_at",
    )
    full_balance = balance.unionByName(late_df)
    store = BureauStore(spark, str(tmp_path))
    store.catch_up(bureau, balance)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(KeyedTable, "upsert", Mock(side_effect=SimulatedCrash))
        store.catch_up(bureau, full_balance)
    for _ in range(2):
        store.catch_up(bureau, full_balance)

    _, refresh_label = store.table.labels()
    assert [row.sk_id_curr for row in store.table.rows_of(refresh_label).collect()] == [
        applicant_id
    ]
    rebuilt = bureau_block(
        bureau, full_balance, fit_vocabulary(bureau), fit_vocabulary(full_balance)
    )
    assert_same_rows(store.block(), rebuilt)


STREAMS = {
    "stream_installment_features": "installments_payments",
    "stream_pos_cash_shares": "pos_cash_balance",
    "stream_bureau_months": "bureau_balance",
    "stream_csv_ingest": "application_csv",
    "stream_score_applications": "application_train",
}


@pytest.mark.parametrize(("name", "table"), STREAMS.items())
def test_restarted_stream_processes_rows_exactly_once(
    spark, rough_dir, tmp_path, name, table
):
    data_dir = copy_tables(rough_dir, tmp_path / "data", **{table: None})
    landing_dir = Path(data_dir, f"{table}.parquet")
    landing_dir.mkdir()
    rows = pq.read_table(f"{rough_dir}/{table}.parquet")

    def run_stream():
        return get_jobs()[name](spark, data_dir, str(tmp_path / "out"))

    pq.write_table(rows[:-25], landing_dir / "first.parquet")
    run_stream()
    pq.write_table(rows[-25:], landing_dir / "second.parquet")
    if not table.startswith("application"):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            crash_after_upsert(patch, "batch-1")
            run_stream()
    run_stream()
    assert_same_rows(run_stream(), run_sql(load_sql_definition(name), rough_dir))


def test_running_stream_processes_new_files(spark, tiny_dir, tmp_path):
    rows = pq.read_table(f"{tiny_dir}/pos_cash_balance.parquet")
    landing_dir = tmp_path / "pos_cash_balance.parquet"
    landing_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_pos_cash_shares, spark, str(tmp_path), every="1 second"
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for name, batch in (("first", rows[:1000]), ("second", rows[1000:])):
                    pq.write_table(batch, landing_dir / f".{name}")
                    (landing_dir / f".{name}").rename(landing_dir / f"{name}.parquet")
                    query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(
        job.result(), run_sql(load_sql_definition("stream_pos_cash_shares"), tiny_dir)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_rejects_existing_output_without_checkpoint(
    spark, tiny_dir, tmp_path, name
):
    get_jobs()[name](spark, tiny_dir, str(tmp_path / "whole"))
    ignore_checkpoints = shutil.ignore_patterns("*_progress")
    shutil.copytree(tmp_path / "whole", tmp_path / "bare", ignore=ignore_checkpoints)
    with pytest.raises(CheckpointMismatchError):
        get_jobs()[name](spark, tiny_dir, str(tmp_path / "bare"))


def test_single_key_lookup_reads_only_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], n_buckets=8)
    table.upsert(spark.range(100).selectExpr("id", "0 AS n"), "all")
    upserted_df = table.upsert(spark.range(7, 8).selectExpr("id", "1 AS n"), "one")
    actual = table.look_up(upserted_df, like=upserted_df)
    assert actual.collect() == [(7, 1)] and table.read().count() == 100
    assert len({Path(path).parent.name for path in actual.inputFiles()}) == 1
    assert table.look_up(upserted_df.limit(0), like=upserted_df).count() == 0


def test_streaming_application_block_matches_batch(spark, tiny_dir, tmp_path):
    batch_df = read_table(spark, tiny_dir, "application_train")
    encoding = fit_encoding(batch_df)
    stream_df = build_application_block(
        stream_table(spark, tiny_dir, "application_train"), encoding
    )
    path = str(tmp_path / "block")
    run(spark, stream_df.writeStream.option("path", path), [path], None)
    expected = build_application_block(batch_df, encoding).toArrow()
    actual = spark.read.parquet(str(tmp_path / "block")).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
