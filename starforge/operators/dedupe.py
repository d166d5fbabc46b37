"""Deduplicate a table to one row per key.

Rows that share a key are combined only through aggregations, so each task partially aggregates
them before the shuffle. A skewed key holding a third of the table costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, lit, max_by, struct

from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize_with_count


def summarize_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key, with `copies` (row count) and `conflict` (whether its rows differ).

    The other columns come from an arbitrary row of the key. Keys are counted first, so rows with
    unique keys pass through unchanged and only duplicates are compared across all columns.
    """
    counts = df.groupBy(*keys).agg(count("*").alias("copies"))
    duplicate_keys, n_duplicate_keys = materialize_with_count(
        counts.filter(col("copies") > 1).drop("copies")
    )
    unique_key_stats = {"copies": lit(1).cast("bigint"), "conflict": lit(False)}
    if not n_duplicate_keys:
        return df.withColumns(unique_key_stats)
    deduped_df = (
        null_safe_join(df, duplicate_keys, keys, "left_semi")
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*keys)
        .agg(
            *(first(name).alias(name) for name in df.columns if name not in keys),
            F.sum("copies").alias("copies"),
            (count("*") > 1).alias("conflict"),
        )
    )
    return (
        null_safe_join(df, duplicate_keys, keys, "left_anti")
        .withColumns(unique_key_stats)
        .unionByName(deduped_df)
    )


def drop_duplicates_and_conflicts(
    df: DataFrame, *keys: str, **derived_columns: Column
) -> DataFrame:
    """Remove exact duplicates, then drop all rows whose key is null or still duplicated."""
    summary = summarize_keys(df.dropna(subset=list(keys)), keys)
    return (
        summary.filter(~col("conflict"))
        .drop("copies", "conflict")
        .withColumns(derived_columns)
    )


def latest_per_key(df: DataFrame, key: str, version: Column) -> DataFrame:
    """Return the full row with the highest `version` for each key."""
    payload = struct(*(name for name in df.columns if name != key))
    latest_df = df.groupBy(key).agg(max_by(payload, version).alias("_row"))
    return latest_df.select(key, "_row.*").select(*df.columns)


def least(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return the lexicographically smallest tuple of `columns` for each key, with nulls last."""
    sort_fields = (
        field for name in columns for field in (isnull(name).alias(f"_no_{name}"), name)
    )
    min_df = df.groupBy(*keys).agg(F.min(struct(*sort_fields)).alias("_row"))
    return min_df.select(*keys, *(f"_row.{name}" for name in columns))
