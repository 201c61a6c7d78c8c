"""Row-wise statistics across columns, ignoring null and NaN values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.names import feature_array_expr
from riskloom.functions.numeric import null_if_nan
from riskloom.functions.sql import alias_exprs

# Maps each output column to its statistic and source columns.
RowSpec = Mapping[str, tuple[str, Sequence[str]]]


def with_row_statistics(df: DataFrame, spec: RowSpec) -> DataFrame:
    """Add one column per entry of ``{name: (statistic, source columns)}``.

    Supports ``min``, ``max``, ``mean``, ``median``, ``sum``, ``prod``, ``std`` (sample),
    ``mad`` (mean absolute deviation), ``geo`` (geometric mean of the positive values) and
    ``kurt`` (bias-corrected excess kurtosis, 0 for constant values). Undefined results are null,
    but ``sum`` returns 0 when all values are missing.
    """
    temp_columns, array_exprs, mean_exprs = {}, {}, {}
    for i, sources in enumerate(
        dict.fromkeys(tuple(sources) for _, sources in spec.values())
    ):
        values, mean = temp_columns[sources] = f"_values_{i}", f"_mean_{i}"
        source_array = feature_array_expr(df, sources)
        array_exprs[values] = (
            f"array_remove(array_compact({source_array}), double('nan'))"
        )
        mean_exprs[mean] = f"try_divide({_array_sum_sql(values, 'x')}, size({values}))"
    stat_exprs = {
        name: _row_statistic_sql(stat, *temp_columns[tuple(sources)])
        for name, (stat, sources) in spec.items()
    }
    return (
        df.selectExpr("*", *alias_exprs(array_exprs))
        .selectExpr("*", *alias_exprs(mean_exprs))
        .selectExpr("*", *alias_exprs(stat_exprs))
        .drop(*array_exprs, *mean_exprs)
    )


def _array_sum_sql(values: str, term: str) -> str:
    return f"reduce({values}, 0D, (total, x) -> total + {term})"


def _row_statistic_sql(stat: str, values: str, mean: str) -> str:
    n = f"double(size({values}))"
    sorted_values = f"sort_array({values})"
    positive_values = f"filter({values}, x -> x > 0)"
    sum_squares = _array_sum_sql(values, f"pow(x - {mean}, 2)")
    sum_fourth_powers = _array_sum_sql(values, f"pow(pow(x - {mean}, 2), 2)")
    formulas = {
        "min": f"array_min({values})",
        "max": f"array_max({values})",
        "mean": mean,
        "median": f"(get({sorted_values}, int(({n} - 1) / 2)) + get({sorted_values}, int({n} / 2))) / 2",
        "sum": _array_sum_sql(values, "x"),
        "prod": f"IF({n} > 0, reduce({values}, 1D, (product, x) -> product * x), NULL)",
        "std": f"IF({n} > 1, sqrt({sum_squares} / ({n} - 1)), NULL)",
        "mad": f"try_divide({_array_sum_sql(values, f'abs(x - {mean})')}, {n})",
        "geo": f"exp(try_divide({_array_sum_sql(positive_values, 'ln(x)')}, size({positive_values})))",
        "kurt": f"""CASE
            WHEN {n} < 4 THEN NULL
            WHEN array_min({values}) = array_max({values}) THEN 0
            ELSE ({n} * ({n} + 1) * try_divide({sum_fourth_powers}, pow({sum_squares}, 2)) - 3 * ({n} - 1))
                * ({n} - 1) / (({n} - 2) * ({n} - 3))
        END""",
    }
    if stat not in formulas:
        raise ValueError(f"unknown row statistic '{stat}'")
    return null_if_nan(formulas[stat])
