"""Save and load encodings so that new applicants get the same features used in training."""

from collections import defaultdict

from pyspark.sql import SparkSession

from riskloom import files
from riskloom.operators.encoding import MAX_LEVELS, CategoricalEncoding
from riskloom.runtime import collect_bounded, local_table, store

# Maps each input table name to its encoding.
Encodings = dict[str, CategoricalEncoding]

_SCHEMA = """table_name string, part string, place int, column_name string,
    levels array<string>, medians array<double>"""


def save_encodings(spark: SparkSession, folder: str, encodings: Encodings) -> None:
    """Overwrite the ``encodings`` table in ``folder`` with one row per encoded column."""
    rows = [
        (
            table,
            attr,
            position,
            column,
            [*levels],
            [*levels.values()] if attr == "medians" else None,
        )
        for table, encoding in encodings.items()
        for attr, levels_by_column in vars(encoding).items()
        for position, (column, levels) in enumerate(levels_by_column.items())
    ]
    store(local_table(spark, rows, _SCHEMA).coalesce(1), f"{folder}/encodings")


def load_encodings(spark: SparkSession, folder: str) -> Encodings | None:
    """Load the saved encodings, if any. Tables with no categorical columns get an empty one."""
    path = f"{folder}/encodings"
    if not files.exists(spark, path):
        return None
    rows = collect_bounded(
        spark.read.schema(_SCHEMA).parquet(path), MAX_LEVELS, "encoded columns"
    )
    encodings = defaultdict(CategoricalEncoding)
    for table, attr, _, column, levels, medians in sorted(rows):
        fitted_values = levels if medians is None else dict(zip(levels, medians))
        getattr(encodings[table], attr)[column] = fitted_values
    return encodings
