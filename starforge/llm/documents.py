"""Schema conventions and helpers shared by all operators on document tables.

A document table has an integer `doc_id` and a `text` column; null text is treated as empty. Ids
may be duplicated or null, so a document is identified by its id and text together. Extra columns
are allowed. Operators that add columns overwrite those of the same name and preserve the rest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return make_valid_utf8(text_or_empty(column))


def identity() -> Column:
    """Return a null-safe join key made of the document id and text hash.

    Its type exactly matches the type it has when read back from a table, so joins on it don't need
    a cast, which would add a shuffle.
    """
    return F.struct("doc_id", xxhash64(text_or_empty())).cast(
        "struct<doc_id bigint, text_hash bigint>"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct only once."""
    struct_col = unique_column_name(df, "fields")
    field_cols = {field: col(struct_col)[field] for field in fields}
    return df.withColumn(struct_col, struct).withColumns(field_cols).drop(struct_col)


def first_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """Keep the first row per key by `order`. Each task deduplicates locally before the shuffle."""
    rank_col = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(order))
    )
    return ranked_df.filter(col(rank_col) == 1).drop(rank_col)
