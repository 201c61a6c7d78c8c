"""Helpers for rendering Spark SQL identifiers and literals.

A feature table has hundreds of columns. A SQL expression costs one JVM call per column, whereas
``Column`` operators cost several calls per operator, so the library builds SQL strings for
``selectExpr`` and ``expr``.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[\w .,:/+-]*", re.ASCII)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | float | None) -> str:
    """Render a value as a SQL literal.

    Strings with special characters are hex-encoded so that parser settings cannot alter them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, float):
        return f"double('{value}')"
    if not isinstance(value, str):
        return str(value)
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def sql_literals(values: Iterable) -> str:
    """Render values as comma-separated literals for ``array(...)`` and ``IN (...)``."""
    return ", ".join(map(literal, values))


def lookup_expr(key: str, mapping: Mapping) -> str:
    """Build an expression that looks up ``key`` in a small mapping, returning null if absent."""
    if not mapping:
        return "NULL"
    entries = sql_literals(part for entry in mapping.items() for part in entry)
    return f"try_element_at(map({entries}), {key})"


def alias_exprs(expressions: Mapping[str, str]) -> list[str]:
    """Format each entry as ``expression AS name``."""
    return [f"{expr} AS {quoted(name)}" for name, expr in expressions.items()]


def columns(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [F.expr(expr) for expr in alias_exprs(expressions)]
