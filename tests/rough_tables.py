"""Generate a copy of the input tables with data quality issues. Injected values are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.sources.schemas import INPUT_TABLES

EDGE_CASE_LEVELS = [
    "nan",
    "NaN",
    "",
    "Mixed",
    "mixed",
    " mixed ",
    "back`tick.dot",
    'it\'s "quoted", \\ too\\',
    "${spark.app.name}",
    "two\nlines",
    "\N{FULLWIDTH TILDE}",
    "\N{BANK} renewed",
]

EDGE_CASE_LINES = [
    "",
    ",",
    " ",
    '""',
    "+7,-0,,,007",
    '"8","1","a ""b"", c","",0,-1,2,1e3,.5,5.,-1.5E-2',
    "9,1,F,x,0,1,2,3,4,5,6,",
    '10,1,F,"unclosed,0',
    '11,1,F,st"ray,0',
    '12,1,F,"closed"early,0',
    '13,1,F, "late",0',
    "14,2147483648",
    "9223372036854775808,1",
    "15, 1",
    "16,1.0",
    "17,1,F,x,0,1,2,inf",
    "18,1,F,x,0,1,2,1d",
    "19,1,F,x,0,1,2,1e999",
    "20,\N{ARABIC-INDIC DIGIT ONE}",
    'NULL,1,"N/A", null',
    '21,1,F,"' + 'long "" text, ' * 5_000 + '",0',
]

# Timestamps around year boundaries and the default refresh cutoff.
EDGE_CASE_TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(2020, 1, 1, tzinfo=UTC),
    datetime(2024, 11, 30, 23, 59, 59, 999_999, UTC),
    datetime(2024, 12, 1, tzinfo=UTC),
    datetime(2024, 12, 31, 20, tzinfo=UTC),
]

_NON_NULL_COLUMNS = {"sk_id_bureau", "sk_id_prev"}
_UNIQUE_KEY_TABLES = {"application_train", "previous_application", "bureau"}
_HOT_APPLICANT_ID = 100_001


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy tables, adding nulls, NaN, zeros, edge-case text, negative IDs, duplicates and skew."""
    rng = np.random.default_rng(7)
    tables = {
        name: pq.read_table(source_dir / f"{name}.parquet")
        for name in (*INPUT_TABLES, "application_csv", "model_nodes", "model_params")
    }
    for name in INPUT_TABLES:
        tables[name] = _inject_edge_cases(name, tables[name], rng)
    tables["application_csv"] = _with_edge_case_files(tables["application_csv"])
    for name, table in tables.items():
        shuffled = table.take(rng.permutation(table.num_rows))
        pq.write_table(shuffled, target_dir / f"{name}.parquet")


def _inject_edge_cases(
    table_name: str, table: pa.Table, rng: np.random.Generator
) -> pa.Table:
    rows = table.to_pylist()
    if table_name in _UNIQUE_KEY_TABLES:
        rows = list({row[table.column_names[0]]: row for row in rows}.values())
    for row in rows:
        for field in table.schema:
            edge_cases = _edge_case_values(table_name, field)
            if edge_cases and rng.random() < 0.15:
                row[field.name] = edge_cases[rng.integers(len(edge_cases))]
        if row.get("sk_id_curr") is not None:
            if table_name != "application_train" and rng.random() < 1 / 3:
                row["sk_id_curr"] = _HOT_APPLICANT_ID
            elif row["sk_id_curr"] % 7 == 0:
                row["sk_id_curr"] *= -1
    if table_name == "application_train":
        rows.append({"sk_id_curr": 0, "target": 2})
    elif table_name != "previous_application":
        rows += rows[::9] + [rows[1]] * (len(rows) // 2)
    return pa.Table.from_pylist(rows, table.schema)


def _edge_case_values(table_name: str, field: pa.Field) -> list:
    if field.name in _NON_NULL_COLUMNS or (table_name, field.name) == (
        "application_train",
        "sk_id_curr",
    ):
        return []
    if pa.types.is_timestamp(field.type):
        return EDGE_CASE_TIMESTAMPS
    if pa.types.is_floating(field.type):
        return [None, float("nan"), 0.0, -0.0, -1.0]
    if field.name in (
        "organization_type",
        "month_status",
        "loan_purpose",
        "card_status",
    ):
        return [None, *EDGE_CASE_LEVELS]
    if pa.types.is_string(field.type):
        return [None, "nan", "xna"]
    return [None]


def _with_edge_case_files(csv_lines: pa.Table) -> pa.Table:
    header = next(
        row["raw_line"] for row in csv_lines.to_pylist() if row["line_no"] == 1
    )
    files = {
        "awkward.csv": EDGE_CASE_LINES,
        "header only.csv": [],
        "short.csv": ["1,2", '"3",NA'],
    }
    new_rows = [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, body in files.items()
        for line_no, line in enumerate([header, *body], 1)
    ]
    rows_with_ids = [row | {"line_id": -i} for i, row in enumerate(new_rows, 1)]
    return pa.concat_tables(
        [csv_lines, pa.Table.from_pylist(rows_with_ids, csv_lines.schema)]
    )
