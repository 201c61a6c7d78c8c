"""Arithmetic on SQL expression strings. Missing values are always null, never NaN."""

INFINITY = "double('inf')"


def null_if_nan(value: str) -> str:
    """Cast to double and replace NaN with null."""
    return f"nanvl(double({value}), double(NULL))"


def null_if_sentinel(value: str, sentinel: int) -> str:
    """Replace a missing-value sentinel with null."""
    return f"IF({value} = {sentinel}, NULL, {value})"


def ratio(numerator: str, divisor: str, offset: int = 0) -> str:
    """Compute ``numerator / (divisor + offset)``; x/0 is infinity with x's sign and 0/0 is null."""
    denom = f"(double({divisor}) + {offset})" if offset else f"double({divisor})"
    return null_if_nan(
        f"IF({denom} = 0, ({numerator}) * {INFINITY}, ({numerator}) / {denom})"
    )


def difference(left: str, right: str) -> str:
    """Compute ``left - right``, or null if either is missing or the result is undefined."""
    return null_if_nan(f"double({left}) - double({right})")


def positive_part(value: str) -> str:
    """Replace negative and missing values with 0."""
    return f"greatest({null_if_nan(value)}, 0D)"


def finite_or_null(value: str) -> str:
    """Replace non-finite values with null."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def utc_year(timestamp: str) -> str:
    """Extract the calendar year in UTC, regardless of the session time zone."""
    return f"year(date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400))))"
