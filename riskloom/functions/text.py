"""CSV parsing and type inference. All functions take and return SQL expression strings."""

from riskloom.functions.numeric import finite_or_null
from riskloom.functions.sql import literal, sql_literals

# Strings that represent a missing value in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ("bigint", "double", "string")

# The quantifiers are possessive, so that lines of any length match without backtracking.
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_record(line: str) -> str:
    """Split an RFC 4180 line into fields, keeping quotes; null if a quote is stray or unclosed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE {literal(_RECORD_PATTERN)}
            THEN regexp_extract_all(concat({line}, ','), {literal(f"({_FIELD_PATTERN}),")}, 1)
    END"""


def unquote_field(field: str) -> str:
    """Unquote and unescape a field returned by :func:`split_record`."""
    content = f"substr({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace({content}, '""', '"'), {field})"""


def null_if_missing(text: str) -> str:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return f"IF({text} IN ({sql_literals(MISSING_TOKENS)}), NULL, {text})"


def try_parse(text: str, sql_type: str) -> str:
    """Strictly parse text as ``sql_type``, returning null if it is malformed or out of range."""
    value = f"try_cast({text} AS {sql_type})"
    if sql_type in ("int", "bigint"):
        return f"IF({text} RLIKE {literal(_INTEGER_PATTERN)}, {value}, NULL)"
    if sql_type == "double":
        return f"IF({text} RLIKE {literal(_DECIMAL_PATTERN)}, {finite_or_null(value)}, NULL)"
    return value


def type_rank(text: str) -> str:
    """Return the ``INFERRED_TYPES`` index of the narrowest matching type; null for null input."""
    return f"""CASE
        WHEN {try_parse(text, "bigint")} IS NOT NULL THEN 0
        WHEN {text} RLIKE {literal(_DECIMAL_PATTERN)} THEN 1
        WHEN {text} IS NOT NULL THEN 2
    END"""


def type_name(rank: str) -> str:
    """Map a column's maximum :func:`type_rank` to a type. All-null columns default to double."""
    return f"coalesce(get(array({sql_literals(INFERRED_TYPES)}), {rank}), 'double')"
