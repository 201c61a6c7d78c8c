"""Pack wide feature tables into a single array column.

Spark copies a row field by field in every sort and join, but copies an array as contiguous
bytes. Feature blocks are therefore packed before joins and unpacked only when written for
downstream consumers. The column metadata stores each feature's name and type, and the library's
operators accept both packed and unpacked tables.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.names import (
    PACKED_COLUMN,
    as_features,
    feature_array_expr,
    feature_columns,
)
from riskloom.functions.sql import quoted


def pack(
    df: DataFrame, keep_cols: Sequence[str], features: Collection[str]
) -> DataFrame:
    """Select ``keep_cols`` and pack the ``features`` present in ``df`` into one array column."""
    feature_cols = {
        name: column for name, column in feature_columns(df).items() if name in features
    }
    dtypes = dict(df.dtypes)
    metadata = {
        "names": list(feature_cols),
        "types": [dtypes[column] for column in feature_cols.values()],
    }
    packed_col = expr(feature_array_expr(df, list(feature_cols)))
    return df.select(*keep_cols, packed_col.alias(PACKED_COLUMN, metadata=metadata))


def repack(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rebuild the packed column with only ``features``, in the given order."""
    metadata = df.schema[PACKED_COLUMN].metadata
    dtypes = dict(zip(metadata["names"], metadata["types"]))
    metadata = {"names": list(features), "types": [dtypes[name] for name in features]}
    packed_col = expr(feature_array_expr(df, features)).alias(
        PACKED_COLUMN, metadata=metadata
    )
    return df.select(
        *(name for name in df.columns if name != PACKED_COLUMN), packed_col
    )


def hint_sort_merge_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint.

    Spark estimates an array's size as one element, so it might otherwise broadcast a large table.
    """
    return df.hint("merge")


def join_packed_blocks(
    df: DataFrame, blocks: Iterable[DataFrame], join_key: str
) -> DataFrame:
    """Left-join packed blocks to a packed table. A block's features are null for unmatched keys."""
    metadata = dict(df.schema[PACKED_COLUMN].metadata)
    joined_df, array_exprs = df, [PACKED_COLUMN]
    for index, block_df in enumerate(blocks):
        block_metadata = block_df.schema[PACKED_COLUMN].metadata
        metadata = {
            field: metadata[field] + block_metadata[field] for field in metadata
        }
        renamed_df = block_df.withColumnRenamed(PACKED_COLUMN, f"_block_{index}")
        joined_df = joined_df.join(hint_sort_merge_join(renamed_df), join_key, "left")
        null_array = f"array_repeat(double(NULL), {len(block_metadata['names'])})"
        array_exprs.append(f"coalesce(_block_{index}, {null_array})")
    packed_col = expr(f"concat({', '.join(array_exprs)})").alias(
        PACKED_COLUMN, metadata=metadata
    )
    return joined_df.select(
        *(name for name in df.columns if name != PACKED_COLUMN), packed_col
    )


def unpack(df: DataFrame) -> DataFrame:
    """Expand the packed column into one column per feature, restoring names and types."""
    metadata = df.schema[PACKED_COLUMN].metadata
    column_exprs = {name: quoted(name) for name in df.columns if name != PACKED_COLUMN}
    for index, (name, sql_type) in enumerate(zip(metadata["names"], metadata["types"])):
        column_exprs[name] = f"CAST({PACKED_COLUMN}[{index}] AS {sql_type})"
    return df.select(as_features(column_exprs))
