"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa

from riskloom.runtime import local_table

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "start",
    "ids",
    "score",
    "rejected",
    "spans",
    "node",
    "count",
    "kind",
)


def prose(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzé"
) -> str:
    """Generate a reproducible sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def documents(spark, rows, schema: str = "doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns that expose column name collisions."""
    extra_cols = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return local_table(spark, rows, schema).selectExpr("*", *extra_cols).repartition(3)


def edge_case_rows(text: str) -> list[tuple]:
    """Return null, empty and blank texts, null IDs, a duplicate row, and one ID with two texts."""
    blank_rows = [(900, None), (901, ""), (902, " \t\n"), (None, None)]
    return [
        *blank_rows,
        (None, text),
        (903, text),
        (903, text),
        (904, "one"),
        (904, "another"),
    ]


def collect_records(result) -> list[dict]:
    """Collect a DataFrame or Arrow table as a list of dictionaries."""
    return (result if isinstance(result, pa.Table) else result.toArrow()).to_pylist()
