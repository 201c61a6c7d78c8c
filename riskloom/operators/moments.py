"""Mergeable aggregation state for incremental roll-up statistics.

A column's state is its count, sum, min, max and sum of squared deviations. Two states can be
merged without their source rows (Chan, Golub and LeVeque, 1979). An undefined sum or deviation is
kept as NaN in the state, so that it propagates through all later merges.
"""

from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import quoted
from riskloom.operators.rollup import Spec, spec_features

# The partial aggregates that each statistic requires.
_REQUIRED_PARTIALS = {
    "min": ("min",),
    "max": ("max",),
    "sum": ("sum",),
    "mean": ("n", "sum"),
    "var": ("n", "sum", "squares"),
}


def _required_partials(spec: Spec) -> list[tuple[str, str]]:
    sources = spec_features(spec).values()
    return list(
        dict.fromkeys(
            (column, partial)
            for column, stat in sources
            for partial in _REQUIRED_PARTIALS[stat]
        )
    )


def _state_column_name(column: str, partial: str) -> str:
    return f"state_{column}_{partial}"


def state_aggregates(spec: Spec) -> dict[str, str]:
    """Return ``{state column: SQL aggregate}`` to compute the state from raw rows."""

    def build_aggregate_expr(column: str, partial: str) -> str:
        value_expr = null_if_nan(quoted(column))
        return {
            "n": f"count({value_expr})",
            "sum": f"coalesce(sum({value_expr}), 0D)",
            "squares": f"coalesce(regr_sxx({value_expr}, {value_expr}), 0D)",
        }.get(partial, f"{partial}({value_expr})")

    return {
        _state_column_name(column, partial): build_aggregate_expr(column, partial)
        for column, partial in _required_partials(spec)
    }


def state_merge_expressions(
    spec: Spec, new_alias: str, old_alias: str
) -> dict[str, str]:
    """Return ``{state column: SQL}`` to merge two joined state tables. The old row may be null."""

    def build_merge_expr(column: str, partial: str) -> str:
        def qualify_columns(partial: str) -> tuple[str, str]:
            name = quoted(_state_column_name(column, partial))
            return f"{new_alias}.{name}", f"{old_alias}.{name}"

        new_col, old_col = qualify_columns(partial)
        if partial in ("min", "max"):
            return (
                f"{'least' if partial == 'min' else 'greatest'}({new_col}, {old_col})"
            )
        total = f"{new_col} + coalesce({old_col}, 0)"
        if partial != "squares":
            return total
        (new_n, old_n), (new_sum, old_sum) = qualify_columns("n"), qualify_columns(
            "sum"
        )
        mean_delta = f"try_divide({new_sum}, {new_n}) - try_divide({old_sum}, {old_n})"
        correction = (
            f"try_divide(pow({mean_delta}, 2) * {new_n} * {old_n}, {new_n} + {old_n})"
        )
        return f"{total} + coalesce({correction}, 0)"

    return {
        _state_column_name(column, partial): build_merge_expr(column, partial)
        for column, partial in _required_partials(spec)
    }


def statistics_from_state(spec: Spec, prefix: str) -> dict[str, str]:
    """Return ``{feature name: SQL}`` to finalize the state. Values match ``rollup.statistics``."""

    def build_statistic_expr(column: str, stat: str) -> str:
        n, total, m2 = (
            quoted(_state_column_name(column, partial))
            for partial in _REQUIRED_PARTIALS["var"]
        )
        formulas = {
            "mean": f"try_divide({total}, {n})",
            "var": f"IF({n} > 1, {m2} / ({n} - 1), NULL)",
        }
        return null_if_nan(formulas.get(stat, quoted(_state_column_name(column, stat))))

    return {
        name: build_statistic_expr(*source)
        for name, source in spec_features(spec, prefix).items()
    }
