"""Read and write CSV folders with headers, preserving strings, doubles and infinities exactly."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from riskloom.functions import text
from riskloom.functions.names import string_columns
from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import literal, alias_exprs, quoted
from riskloom.operators.cleaning import nan_to_null
from riskloom.sources.csv_records import read_fields

_DIALECT = {
    "header": True,
    # Fail the read if headers differ between files.
    "enforceSchema": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Keep each output file small enough for one task, so even unsplittable files are read in parallel.
_CELLS_PER_FILE = 10_000_000

# Lower than zlib's default of six, trading compression ratio for speed.
_GZIP_LEVEL = "FOUR"

# Matches the trailing ".0" on integers written by tools without a nullable integer type.
_ZERO_FRACTION = r"(?<=[0-9])\.0*\z"


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a CSV folder in overwrite mode. Missing values become empty fields."""
    nan_to_null(df).write.mode("overwrite").option(
        "zlib.compress.level", _GZIP_LEVEL
    ).options(
        **_DIALECT,
        compression=compression,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        maxRecordsPerFile=_CELLS_PER_FILE // len(df.columns),
    ).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or folder with a header, converting missing-value tokens to nulls.

    ``types`` maps lower-case column names to types. For other columns the narrowest type that
    fits all values is inferred, which costs an extra pass. Integers may be formatted like 1.0. A
    malformed record, or a value that does not fit its declared type, fails the read. To quarantine
    such records instead, see ``sources.csv_lines``.
    """
    df = read_fields(spark, path)
    declared = {name: (types or {}).get(name.lower()) for name in df.columns}
    undeclared = [name for name, sql_type in declared.items() if sql_type is None]
    dtypes = declared | _infer_types(_nullify_missing_tokens(df), undeclared)
    return df.selectExpr(
        alias_exprs({name: _cast_sql(name, dtype) for name, dtype in dtypes.items()})
    )


def materialize_csv(df: DataFrame, path: str, compression: str = "none") -> DataFrame:
    """Write ``df`` to the CSV folder at ``path`` and read it back."""
    write_csv(df, path, compression)
    reader = df.sparkSession.read.options(**_DIALECT, multiLine=True, mode="FAILFAST")
    return _nullify_missing_tokens(reader.csv(path, schema=df.schema))


def _nullify_missing_tokens(df: DataFrame) -> DataFrame:
    cleaned_cols = {
        name: expr(text.null_if_missing(quoted(name))) for name in string_columns(df)
    }
    return df.withColumns(cleaned_cols)


def _infer_types(df: DataFrame, names: list[str]) -> dict[str, str]:
    if not names:
        return {}
    # Treat infinity tokens as doubles during type inference.
    infinity_pattern = literal(r"(?i)\A[+-]?inf(inity)?\z")
    max_ranks = [
        f"max(IF({field} RLIKE {infinity_pattern}, 1, {text.type_rank(field)}))"
        for field in map(quoted, names)
    ]
    return dict(
        zip(names, df.selectExpr([text.type_name(rank) for rank in max_ranks]).first())
    )


def _cast_sql(name: str, sql_type: str) -> str:
    field = quoted(name)
    if sql_type == "string":
        return text.null_if_missing(field)
    error_prefix = literal(f"column {name} holds a value that is no {sql_type}: ")
    normalized = field
    if sql_type in ("int", "bigint"):
        integer_text = f"regexp_replace({field}, {literal(_ZERO_FRACTION)}, '')"
        normalized = f"IF(contains({field}, '.'), {integer_text}, {field})"
    # The lambda stops Spark codegen from fusing all columns into a Java method too long to compile.
    error_expr = (
        f"transform(array({field}), bad -> raise_error({error_prefix} || bad))[0]"
    )
    # A failed cast throws an expensive Java exception, so valid fields must never trigger one.
    cast_expr = f"coalesce(try_cast({normalized} AS {sql_type}), {error_expr})"
    value_expr = f"IF({text.null_if_missing(field)} IS NULL, NULL, {cast_expr})"
    return null_if_nan(value_expr) if sql_type == "double" else value_expr
