"""Read the input tables from a folder of ``<table>.parquet`` or ``<table>.csv``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom import files
from riskloom.functions.sql import quoted
from riskloom.runtime import map_concurrently, materialize
from riskloom.sources.csv_files import read_csv
from riskloom.sources.schemas import INPUT_TABLES, SCHEMAS

Tables = dict[str, DataFrame]

# Limits the micro-batch size when a stream starts with a large backlog.
_BYTES_PER_BATCH = 256 << 30


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns that the jobs require."""


def read_table(
    spark: SparkSession, folder: str, table: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Read one table with lower-case column names and its declared types.

    Fails fast if a required column, or an optional one listed in ``needs``, is missing. CSV is
    materialized to a scratch table so that it is parsed only once.
    """
    path = _resolve_table_path(spark, folder, table, ("parquet", "csv"))
    if path.lower().endswith(".parquet"):
        return _conform_to_schema(spark.read.parquet(path), table, needs)
    return materialize(parse_csv_table(spark, folder, table, needs), table, "zstd")


def parse_csv_table(
    spark: SparkSession, folder: str, table: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`read_table`, but reads ``<table>.csv`` directly, reparsing it on every action."""
    path = _resolve_table_path(spark, folder, table, ("csv",))
    return _conform_to_schema(
        read_csv(spark, path, SCHEMAS[table].types()), table, needs
    )


def read_tables(
    spark: SparkSession,
    folder: str,
    tables: Iterable[str] = INPUT_TABLES,
    needs: Mapping[str, Sequence[str]] | None = None,
) -> Tables:
    """Read tables concurrently, by default the applications and the six history tables."""

    def read(table: str) -> DataFrame:
        return read_table(spark, folder, table, (needs or {}).get(table, ()))

    return map_concurrently(spark, read, tables)


def stream_table(
    spark: SparkSession, folder: str, table: str, needs: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet table as a stream in which each new file appends rows.

    The schema has the declared columns plus any extra columns in the files present at startup.
    """
    column_types = SCHEMAS[table].types()
    # A glob pattern can match a single file, a folder, or a path that does not exist yet.
    pattern = f"{folder}/{{{table}.parquet}}"
    if files.has_data(spark, f"{folder}/{table}.parquet"):
        existing_df = spark.read.parquet(pattern)
        _check_columns(existing_df, table, needs)
        for name, sql_type in existing_df.dtypes:
            column_types.setdefault(name.lower(), sql_type)
    schema = ", ".join(
        f"{quoted(name)} {sql_type}" for name, sql_type in column_types.items()
    )
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


def _resolve_table_path(
    spark: SparkSession, folder: str, table: str, formats: Sequence[str]
) -> str:
    names = [f"{table}.{extension}" for extension in formats]
    default_path = f"{folder}/{names[0]}"
    if files.exists(spark, default_path):
        return default_path
    entries = files.glob_paths(spark, f"{folder}/*")
    paths_by_name = {path.rsplit("/", 1)[-1].lower(): path for path in entries}
    for name in names:
        if name in paths_by_name:
            return paths_by_name[name]
    raise FileNotFoundError(f"{folder} holds no {' or '.join(names)}")


def _check_columns(df: DataFrame, table: str, needs: Sequence[str]) -> None:
    actual_cols = {name.lower() for name in df.columns}
    required_cols = dict.fromkeys([*SCHEMAS[table].required_columns(), *needs])
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{table} lacks the columns {', '.join(missing_cols)}"
        )


def _conform_to_schema(df: DataFrame, table: str, needs: Sequence[str]) -> DataFrame:
    _check_columns(df, table, needs)
    declared = SCHEMAS[table].types()
    target_dtypes = [
        (name.lower(), declared.get(name.lower(), dtype)) for name, dtype in df.dtypes
    ]
    if target_dtypes == df.dtypes:
        return df
    return df.selectExpr(
        [
            f"CAST({quoted(source)} AS {sql_type}) AS {quoted(name)}"
            for source, (name, sql_type) in zip(df.columns, target_dtypes)
        ]
    )
