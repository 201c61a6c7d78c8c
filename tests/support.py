"""Helpers for running jobs and comparing their results."""

import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from riskloom.cli import get_jobs
from riskloom.sources.schemas import SCHEMAS

# Disable partition coalescing and automatic broadcast joins to mimic plans for large inputs.
LARGE_INPUT_PLANS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_jobs(spark, data_dir: str, job_names: list[str]) -> dict[str, Future]:
    """Run jobs concurrently, since each mostly idles on small inputs. Return completed futures."""
    jobs = get_jobs()
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), jobs[name])
            for name in job_names
        }


def copy_tables(source: str, target: Path, **changes) -> str:
    """Copy the input tables. ``changes`` maps a table name to a transform, or None to skip it."""
    target.mkdir(exist_ok=True)
    for name in SCHEMAS:
        transform = changes.get(name, lambda table: table)
        if transform:
            table = transform(pq.read_table(f"{source}/{name}.parquet"))
            pq.write_table(table, target / f"{name}.parquet")
    return str(target)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row):
        exact = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        rounded = [
            (value is None, float(f"{round(value or 0, 7):.9g}"))
            for value, is_float in zip(row, float_mask)
            if is_float
        ]
        return exact, rounded

    float_mask = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    columns = [
        (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()
        for column in table.columns
    ]
    return sorted(zip(*columns), key=sort_key)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_same_rows(actual, expected) -> None:
    """Assert equal schemas and rows, in any row order. Floats use a tolerance; NaN always fails."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row == expected_row:
            continue
        for name, left, right in zip(actual.column_names, actual_row, expected_row):
            both_floats = isinstance(left, float) and isinstance(right, float)
            is_close = both_floats and math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            )
            assert (
                is_close or left == right
            ), f"{name}: {left!r} != {right!r} in row {expected_row[:3]}"


def pairwise_auc(labels, scores) -> float | None:
    """Compute AUC over all positive-negative pairs, or return None if either class is missing."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores, dtype=float)
    pos_scores = scores[labels][:, None]
    neg_scores = scores[~labels][None, :]
    if not pos_scores.size or not neg_scores.size:
        return None
    return float(((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def distance_to_curve(points, curve) -> float:
    """Return the maximum Chebyshev distance from the ``(fpr, tpr)`` points to a ROC curve."""
    grid = np.linspace(0, 2, 20_001)
    knots = curve.fpr + curve.tpr
    axis_distances = [
        np.abs(points[axis].to_numpy()[:, None] - np.interp(grid, knots, curve[axis]))
        for axis in ("fpr", "tpr")
    ]
    return float(np.maximum(*axis_distances).min(axis=1).max())
