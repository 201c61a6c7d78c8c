"""Spark utilities shared by all jobs: scratch storage, materialization and bounded collects."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_OUTPUT_MARKER = "_RISKLOOM_OUTPUT"
_MIN_TARGET_FILE_BYTES = 2 << 20

_settings_lock = threading.RLock()


class SizeLimitExceededError(ValueError):
    """Raised when data that must stay small, such as a vocabulary or model, exceeds its limit."""


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one.
    """
    with _settings_lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        return _temporary_folder()


@cache
def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, scoped to this Spark application."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/riskloom-{app_id}/{name}-{uuid.uuid4().hex[:12]}"


def prepare_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Validate, mark and return ``out_dir``, or return a new scratch path if it is ``None``.

    Jobs overwrite their own earlier outputs. To protect unrelated data, a folder is accepted
    only if it is new, is empty, or contains the marker file from an earlier job.
    """
    if out_dir is None:
        return scratch_path(spark, "output")
    marker = f"{out_dir}/{_OUTPUT_MARKER}"
    if not files.exists(spark, marker):
        if files.has_data(spark, out_dir):
            raise FileExistsError(
                f"{out_dir} holds other data; choose a new or empty folder"
            )
        files.write_text(spark, marker, "Jobs may replace the tables in this folder.\n")
    return out_dir


def store(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_wide(
    rows: DataFrame, path: str, filter_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`store`, but faster for hundreds of numeric columns.

    Dictionary encoding is disabled because zstd already compresses repeated values. Column
    statistics for predicate pushdown are written only for ``filter_cols``.
    """
    disabled = (
        "enable.dictionary",
        "column.statistics.enabled",
        "size.statistics.enabled",
    )
    options = {f"parquet.{setting}": False for setting in disabled}
    options |= {
        f"parquet.column.statistics.enabled#{name}": True for name in filter_cols
    }
    rows.write.mode("overwrite").options(**options).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, name: str, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives executor loss."""
    return store(rows, scratch_path(rows.sparkSession, name), compression)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but preserves partitioning and row order within partitions."""
    spark = rows.sparkSession
    with _settings_lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def spread(rows: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a table with a few large files across all cores before expensive per-row work.

    Each Parquet row group is read by one task, however large. Tables with many files are unchanged.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    paths = rows.inputFiles()
    if (
        0 < len(paths) <= n_cores // 2
        and files.size(spark, paths[0]) >= _MIN_TARGET_FILE_BYTES
    ):
        return rows.repartition(n_cores, partition_key)
    return rows


def cache_capacity(spark: SparkSession) -> int:
    """Estimate the total on-heap storage memory of the current executors, in bytes."""
    executors = spark._jsc.sc().statusTracker().getExecutorInfos()
    sizes = sorted(executor.totalOnHeapStorageMemory() for executor in executors)
    # The list includes the driver, which caches data only when it is the sole process.
    return sizes[len(sizes) // 2] * max(1, len(sizes) - 1) if sizes else 0


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all of ``rows``, raising rather than truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise SizeLimitExceededError(f"more than {limit:,} {description}")
    return collected


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of Python values. Arrow makes it a local relation of known size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(spark: SparkSession, *funcs: Callable, at_once: int = 8) -> list:
    """Run independent functions in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, at_once: int = 8
) -> dict:
    """Apply ``func`` to each item concurrently and return ``{item: func(item)}``."""
    items = list(items)
    results = run_concurrently(
        spark, *(partial(func, item) for item in items), at_once=at_once
    )
    return dict(zip(items, results))
