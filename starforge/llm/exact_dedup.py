"""Skew-aware exact deduplication that resolves hot keys before the shuffle.

A Misra-Gries summary (Spark's `freqItems`) finds every digest that may exceed a given fraction of
the rows. These few candidates are counted exactly, and the ids to keep for the confirmed hot keys
are broadcast, so their duplicates are resolved map-side. Only the remaining digests are shuffled.
The implementation uses DataFrame operations only.

Texts are compared by SHA-256 digest, with null treated as the empty string. Each duplicate group
keeps its largest `doc_id`, with null ids ranked last. Empty input produces no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    sha2,
)

from starforge.llm.documents import first_per_key, text_or_empty, unique_column_name
from starforge.scratch import materialize, materialize_with_count, release

# Limits the broadcast and each task's summary to 1,000 rows. All summaries are merged on one node.
HOT_KEY_FRACTION = 1e-3


def mark_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return each row's `doc_id`, its group's `keep_id` and `group_size`, `kept` and `text_sha256`.

    Rows with the same id and text each count toward the group size and get the same `kept` flag.
    Other columns are ignored.
    """
    digests, n_rows = _materialize_digests(docs)
    hot_keys = broadcast(find_hot_digests(digests, n_rows, hot_key_fraction))
    hot_rows = digests.join(hot_keys, "text_sha256")
    cold_rows = digests.join(hot_keys, "text_sha256", "left_anti")
    duplicate_groups = materialize(
        _aggregate_duplicate_groups(cold_rows).filter(col("group_size") > 1)
    )
    keep_id = coalesce("keep_id", "doc_id")
    return hot_rows.unionByName(
        cold_rows.join(duplicate_groups, "text_sha256", "left")
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, hot_key_fraction: float = HOT_KEY_FRACTION
) -> DataFrame:
    """Return exactly one row per text, with all columns, even if the retained row is duplicated."""
    digests, n_rows = _materialize_digests(docs)
    digest_col, keep_id_col, size_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "size")
    )
    hot_keys = find_hot_digests(digests, n_rows, hot_key_fraction).toDF(
        digest_col, keep_id_col, size_col
    )
    release(digests)
    candidates = (
        docs.withColumn(digest_col, _digest())
        .join(broadcast(hot_keys), digest_col, "left")
        .filter(isnull(size_col) | col(keep_id_col).eqNullSafe(col("doc_id")))
        .drop(keep_id_col, size_col)
    )
    return first_per_key(candidates, digest_col, desc("doc_id")).drop(digest_col)


def find_hot_digests(
    digests: DataFrame, n_rows: int, hot_key_fraction: float
) -> DataFrame:
    """Return duplicated digests exceeding `hot_key_fraction` of the rows, with the ids to keep.

    The result has fewer than `1 / hot_key_fraction` rows, regardless of the input size.
    """
    summary = digests.freqItems(["text_sha256"], hot_key_fraction)
    candidates = summary.select(explode(summary.columns[0]).alias("text_sha256"))
    groups = _aggregate_duplicate_groups(
        digests.join(broadcast(candidates), "text_sha256", "left_semi")
    )
    return materialize(
        groups.filter(col("group_size") > max(1, hot_key_fraction * n_rows))
    )


def _digest() -> Column:
    return sha2(text_or_empty(), 256)


def _materialize_digests(docs: DataFrame) -> tuple[DataFrame, int]:
    doc_id = col("doc_id").cast("bigint")
    return materialize_with_count(docs.select(doc_id, _digest().alias("text_sha256")))


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
