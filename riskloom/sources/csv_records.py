"""Parse CSV files with headers into records and fields, using the same rules at any file size.

A record ends at an LF or CRLF outside quotes, and quoting follows RFC 4180. Empty lines are
skipped, and short records are padded with nulls. Any other deviation is an error.

Files are always split across tasks at line feeds. If a file has multiline quoted fields,
a running quote count determines which lines belong to the same record.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from riskloom.functions import text
from riskloom.functions.sql import columns, literal, alias_exprs
from riskloom.operators.ordering import SLICE, with_running_totals
from riskloom.runtime import SizeLimitExceededError, materialize

MAX_RECORD_BYTES = 64 << 20

_RECORD = "IF(endswith(value, char(13)), left(value, length(value) - 1), value)"
_QUOTE_PARITY = """(octet_length(value) - octet_length(replace(value, '"'))) % 2"""
_HEADER_NAMES = (
    f"transform({text.split_record(_RECORD)}, name -> {text.unquote_field('name')})"
)


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder into one string column per header field."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file", f"_metadata.file_block_start AS {SLICE}", "value"
    )
    header = lines_df.filter(f"{SLICE} = 0").selectExpr(_RECORD, _HEADER_NAMES).first()
    if header is None:
        raise ValueError(f"{path} has no header")
    is_header = f"{_RECORD} = {literal(header[0])}"
    numbered_df = lines_df.withColumn("line", monotonically_increasing_id())
    irregular_df = materialize(
        _find_irregular_files(numbered_df, is_header), "csv-files"
    )
    if irregular_df.isEmpty():
        return _split_fields(lines_df.filter(f"NOT {is_header}"), header[1], path)

    regular_df = lines_df.join(irregular_df, "file", "anti")
    assembled_df = _assemble_records(numbered_df, irregular_df)
    headers_df = regular_df.filter(is_header).select("value").limit(1)
    headers_df = headers_df.union(assembled_df.filter("record_no = 1").select("value"))
    (names,), *other_headers = headers_df.selectExpr(_HEADER_NAMES).distinct().take(2)
    if other_headers:
        raise ValueError(f"the files of {path} have different headers")
    records_df = regular_df.filter(f"NOT {is_header}").select("value")
    return _split_fields(
        records_df.union(assembled_df.filter("record_no > 1").select("value")),
        names,
        path,
    )


def _find_irregular_files(lines_df: DataFrame, is_header: str) -> DataFrame:
    """Find files that do not consist of the expected header followed by one record per line."""
    agg_exprs = columns(
        n_toggles=f"sum({_QUOTE_PARITY})",
        n_headers=f"count_if({is_header})",
        is_headed=f"min_by({is_header}, line) FILTER (WHERE {SLICE} = 0)",
    )
    file_stats_df = lines_df.groupBy("file").agg(*agg_exprs)
    return file_stats_df.filter(
        "n_toggles > 0 OR n_headers > 1 OR is_headed IS NOT TRUE"
    )


def _assemble_records(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Merge the given files' lines into ``(file, record_no, value)`` records, numbered from 1."""
    if unclosed := files_df.filter("n_toggles % 2 = 1").first():
        raise ValueError(f"a quote in {unclosed.file} is never closed")
    lines_df = materialize(lines_df.join(files_df, "file", "semi"), "csv-lines")
    toggles_df = with_running_totals(
        lines_df, ["file"], ["line"], {"toggles": _QUOTE_PARITY}
    )
    starts_record = f"int(toggles % 2 = {_QUOTE_PARITY})"
    numbered_df = with_running_totals(
        toggles_df, ["file"], ["line"], {"record_no": starts_record}
    )
    grouped_lines = materialize(numbered_df, "csv-lines").groupBy("file", "record_no")

    sizes_df = grouped_lines.agg(*columns(size="sum(octet_length(value) + 1)"))
    if oversized := sizes_df.filter(f"size > {MAX_RECORD_BYTES}").first():
        raise SizeLimitExceededError(
            f"record {oversized.record_no} of {oversized.file} has {oversized.size:,} bytes"
        )
    record_expr = f"listagg(value, char(10)) WITHIN GROUP (ORDER BY {SLICE}, line)"
    return grouped_lines.agg(*columns(value=record_expr))


def _split_fields(
    records_df: DataFrame, names: list[str] | None, path: str
) -> DataFrame:
    if names is None or len({name.lower() for name in names}) < len(names):
        raise ValueError(
            f"the header of {path} has a misplaced quote or a repeated name"
        )

    def build_error(reason: str) -> str:
        return f"raise_error({literal(f'a record of {path} has {reason}: ')} || left(record, 200))"

    validated_fields = f"""CASE
        WHEN fields IS NULL THEN {build_error("a misplaced quote")}
        WHEN size(fields) > {len(names)} THEN {build_error(f"more than {len(names)} fields")}
        WHEN contains(record, '"') THEN transform(fields, field -> {text.unquote_field("field")})
        ELSE fields
    END AS fields"""
    column_exprs = {
        name or f"_c{i}": f"get(fields, {i})" for i, name in enumerate(names)
    }
    return (
        records_df.filter("value NOT IN ('', char(13))")
        # The generator blocks predicate pushdown, which would parse headers and partial records.
        .selectExpr(f"explode(array({_RECORD})) AS record")
        .selectExpr("record", f"{text.split_record('record')} AS fields")
        .selectExpr(validated_fields)
        .selectExpr(alias_exprs(column_exprs))
    )
