"""Tests for jobs on inputs with empty tables or no labels."""

import pytest

from riskloom.cli import get_jobs
from riskloom.definitions import load_sql_definition
from riskloom.sources.schemas import HISTORY_TABLES, INPUT_TABLES
from tests.support import assert_same_rows, copy_tables, run_jobs, run_sql

# Expected row counts for jobs that produce output even when the input is empty.
FIXED_ROW_COUNTS = {
    "auc_by_fold": 5,
    "auc_pooled": 1,
    "block_shapes": 5,
    "history_key_audit": 6,
    "score_log_append": 10,
    "approx_auc": 6,
}
EMPTY_OUTPUT_JOBS = [
    "application_features",
    "bureau_features",
    "capped_extract",
    "csv_ingest",
    "csv_roundtrip",
    "scan_head",
    "spec_rollup",
    "merge_installment_deliveries",
    "refresh_bureau_features",
    "roc_report",
    "best_iteration",
    "approx_roc_curve",
    "stream_installment_features",
    "stream_bureau_months",
    "stream_csv_ingest",
]


def empty_table_overrides(*table_names: str) -> dict:
    return dict.fromkeys(table_names, lambda table: table[:0])


def test_empty_tables_produce_empty_results_or_zero_counts(spark, tiny_dir, tmp_path):
    data_dir = copy_tables(
        tiny_dir, tmp_path, **empty_table_overrides(*INPUT_TABLES, "application_csv")
    )
    expected = FIXED_ROW_COUNTS | dict.fromkeys(EMPTY_OUTPUT_JOBS, 0)
    futures = run_jobs(spark, data_dir, list(expected))
    assert {
        name: future.result().num_rows for name, future in futures.items()
    } == expected


@pytest.mark.parametrize("name", ["feature_matrix", "score_new_applicants"])
def test_applicants_without_history_are_retained(spark, tiny_dir, tmp_path, name):
    data_dir = copy_tables(tiny_dir, tmp_path, **empty_table_overrides(*HISTORY_TABLES))
    assert_same_rows(
        get_jobs()[name](spark, data_dir), run_sql(load_sql_definition(name), data_dir)
    )
