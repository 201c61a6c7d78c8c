"""Strict parsing of CSV text stored as one row per line.

The input has ``file_name``, ``line_no`` (1-based) and ``raw_line``. Spark's CSV reader silently
repairs bad quoting; this parser gives every record a status so invalid ones can be quarantined.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions import text
from riskloom.functions.sql import columns, alias_exprs, quoted

ACCEPTED = "status = 'ok'"


def _tokenize_lines(lines_df: DataFrame) -> DataFrame:
    records_df = lines_df.filter("line_no != 1 AND raw_line != ''")
    return records_df.selectExpr("*", f"{text.split_record('raw_line')} AS fields")


def parse_lines(lines_df: DataFrame, types: Mapping[str, str], key: str) -> DataFrame:
    """Add a ``status`` and the typed fields to each line, dropping headers and empty lines.

    The status is the first match among ``bad_quoting``, ``too_many_fields``, ``bad_number`` and
    ``no_id``, otherwise ``ok``. Only ``ok`` lines have values. Also supports streaming DataFrames.
    """
    texts = f"transform(fields, field -> {text.null_if_missing(text.unquote_field('field'))}) AS texts"
    parsed_exprs, parse_failure_checks = {}, []
    for position, (name, sql_type) in enumerate(types.items()):
        field = f"get(texts, {position})"
        parsed_exprs[name] = text.try_parse(field, sql_type)
        parse_failure_checks.append(f"({field} IS NOT NULL AND {quoted(name)} IS NULL)")
    status_expr = f"""CASE
        WHEN texts IS NULL THEN 'bad_quoting'
        WHEN size(texts) > {len(types)} THEN 'too_many_fields'
        WHEN {" OR ".join(parse_failure_checks)} THEN 'bad_number'
        WHEN {quoted(key)} IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS status"""
    output_exprs = {name: f"IF({ACCEPTED}, {quoted(name)}, NULL)" for name in types}
    return (
        _tokenize_lines(lines_df)
        .selectExpr("*", texts)
        .selectExpr("*", *alias_exprs(parsed_exprs))
        .selectExpr("*", status_expr)
        .selectExpr(
            *map(quoted, lines_df.columns), "status", *alias_exprs(output_exprs)
        )
    )


def infer_line_types(lines_df: DataFrame) -> DataFrame:
    """Infer the type and count the missing values of each header column in each file.

    Records with bad quoting or more fields than the header are excluded. Cells are pre-aggregated
    by record width before the join to the header, so the join stays small regardless of file size.
    """
    max_rank = f"max({text.type_rank('value')})"
    cell_stats_df = (
        _tokenize_lines(lines_df)
        .selectExpr(
            "*", "size(fields) AS width", "posexplode_outer(fields) AS (place, field)"
        )
        .selectExpr(
            "*", f"{text.null_if_missing(text.unquote_field('field'))} AS value"
        )
        .groupBy("file_name", "width", "place")
        .agg(*columns(cells="count(1)", filled="count(value)", rank=max_rank))
    )
    header_df = (
        lines_df.filter("line_no = 1")
        .selectExpr("file_name", f"{text.split_record('raw_line')} AS names")
        .distinct()
        .selectExpr(
            "file_name",
            "size(names) AS n_columns",
            "posexplode(names) AS (place, name)",
        )
    )
    width_filter = "FILTER (WHERE width <= n_columns)"
    return (
        header_df.join(cell_stats_df, ["file_name", "place"], "left")
        .groupBy("file_name", "place", "name")
        .agg(
            expr(f"coalesce(sum(cells) {width_filter}, 0) AS n_cells"),
            expr(f"coalesce(sum(filled) {width_filter}, 0) AS n_present"),
            expr(f"max(rank) {width_filter} AS rank"),
        )
        .selectExpr(
            "file_name",
            f"{text.unquote_field('name')} AS column_name",
            "place + 1 AS column_no",
            f"{text.type_name('rank')} AS inferred_type",
            "n_present",
            # Every record has at least one cell, so the maximum cell count is the record count.
            "max(n_cells) OVER (PARTITION BY file_name) - n_present AS n_missing",
        )
    )
