"""Reference SQL queries, in DuckDB's dialect, that define the jobs' expected output.

The queries live in ``sql`` directories next to the jobs, read the input tables by name, and are
written for clarity rather than speed. The tests compare each job against its reference query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a reference query. Trained and estimated results have none."""
    return name in _SQL_FILES


def expand_sql_references(sql: str) -> str:
    """Replace each ``{name}`` placeholder with the named query, inlined as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )


def load_sql_definition(name: str) -> str:
    """Load ``<name>.sql`` and expand its references to other queries."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))
