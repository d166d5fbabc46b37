"""Holdout split and sampling of labelled documents for training the quality models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    xxhash64,
)

from starforge.llm.documents import valid_utf8_text

FOLDS = 5


def is_held_out() -> Column:
    """Return true for the fifth of ids held out for testing, and false for null ids."""
    fold = crc32(col("doc_id").cast("string")) % FOLDS
    return coalesce(fold == 0, lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return `text`, `label` and a deterministic hash `draw` for rows of up to `max_documents` ids.

    `labels` has `doc_id` and `quality` (0 or 1). Other values and null ids are ignored, and
    conflicting labels resolve to 0. Ids are sampled by hash, so the result does not depend on
    partitioning. The limit on the number of ids makes them safe to broadcast.
    """
    valid_labels = labels.filter(isnotnull("doc_id") & col("quality").isin(0, 1))
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    sample_key = xxhash64("doc_id", "text").alias("draw")
    return sample.select(valid_utf8_text().alias("text"), "label", sample_key)
