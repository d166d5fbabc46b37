"""Assign documents to size-bounded shards with extendible hashing, using only DataFrame operations.

A bucket holds the documents that share a hash prefix. It splits on the next bit only if it exceeds
the byte limit, so shards within the limit stay stable as the corpus grows. The directory is indexed
by as many leading bits as the deepest shard uses, and several slots may point to the same shard.
Only occupied slots are stored. The directory grows with the corpus, so it is kept as a DataFrame.

A bucket id is its hash prefix with a leading 1 bit: the root is 1, and `b` splits into `2b` and
`2b + 1`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from starforge.llm.documents import text_or_empty, unique_column_name
from starforge.operators.frames import union_all
from starforge.scratch import materialize, materialize_with_metrics, release

HASH_BITS = 62
MAX_SHARD_BYTES = 16 * 2**20
SHARD_COLUMNS = ("shard_id", "shard_depth", "shard_bytes")
# Extra hash bits examined per pass, beyond the depth a uniform distribution would need.
_SPARE_BITS = 3


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add the text's UTF-8 size `n_bytes`, and its shard's id, hash depth and size.

    The hash covers both id and text, so duplicate texts and null or duplicate ids do not cause
    skew. Null text counts as zero bytes. Rows with the same hash cannot be split, so a shard
    exceeds the limit only if it holds a single document, possibly in duplicate rows. Empty input
    produces no shards. Existing columns with the output names are overwritten.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    directory, global_depth = build_shard_directory(
        docs.select(_hash().alias("hash"), n_bytes.alias("n_bytes")), max_bytes
    )
    slot_col = unique_column_name(docs, "slot")
    new_cols = {"n_bytes": n_bytes, slot_col: _bucket(_hash(), global_depth)}
    keyed = docs.drop(*SHARD_COLUMNS).withColumns(new_cols)
    return keyed.join(
        directory.withColumnRenamed("slot", slot_col), slot_col, "left"
    ).drop(slot_col)


def write_shards(docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES) -> None:
    """Write one Parquet file per shard to `path/shard_id=<id>`. The path must not exist yet."""
    sharded = assign_shards(docs, max_bytes).drop("shard_depth", "shard_bytes")
    ordered = sharded.repartition("shard_id").sortWithinPartitions("shard_id", "doc_id")
    ordered.write.parquet(path, partitionBy="shard_id")


def build_shard_directory(
    doc_sizes: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return the slot-to-shard directory and its global depth for rows of `hash` and `n_bytes`.

    Each pass computes bucket sizes at several depths at once. Only rows in buckets that are still
    too large at the deepest level continue to the next pass.
    """
    materialized, metrics = materialize_with_metrics(
        doc_sizes, largest=F.sum("n_bytes")
    )
    pending = materialized
    assigned = []
    pass_results = []
    depth = -1
    while not pass_results or metrics["largest"]:
        required_bits = ((metrics["largest"] or 0) // max_bytes).bit_length()
        min_depth = depth + 1
        depth = min(depth + required_bits + _SPARE_BITS, HASH_BITS)
        pending = pending.withColumn("cell", _bucket(col("hash"), depth))
        shard_map, metrics = materialize_with_metrics(
            _map_buckets_to_shards(pending, min_depth, depth, max_bytes),
            largest=F.max(when(isnull("shard_id"), col("cell_bytes"))),
            deepest=F.max("shard_depth"),
        )
        pass_results.append(shard_map)
        assigned.append(pending.join(shard_map.filter(isnotnull("shard_id")), "cell"))
        pending = pending.join(
            shard_map.filter(isnull("shard_id")), "cell", "left_semi"
        )

    global_depth = metrics["deepest"] or 0
    slot = _bucket(col("hash"), global_depth).alias("slot")
    directory = materialize(union_all(assigned).select(slot, *SHARD_COLUMNS).distinct())
    release(materialized, *pass_results)
    return directory, global_depth


def _map_buckets_to_shards(
    df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each bucket at `max_depth` (`cell`) to its shallowest ancestor that needs no split.

    Only depths from `min_depth` through `max_depth` are considered. The shard columns are null if
    the bucket itself still needs to be split.
    """
    leaf_buckets = df.groupBy("cell").agg(
        F.sum("n_bytes").alias("cell_bytes"),
        F.min("hash").alias("low"),
        F.max("hash").alias("high"),
    )
    exploded = leaf_buckets.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    ancestors = exploded.withColumn(
        "bucket", expr(f"shiftright(cell, {max_depth} - depth)")
    )
    candidate_shards = (
        ancestors.groupBy("bucket")
        .agg(
            F.sum("cell_bytes").alias("bytes"),
            (F.min("low") == F.max("high")).alias("single"),
        )
        .filter((col("bytes") <= max_bytes) | col("single"))
    )
    is_candidate = isnotnull("bytes")
    return (
        ancestors.join(candidate_shards, "bucket", "left")
        .groupBy("cell", "cell_bytes")
        .agg(
            F.min(when(is_candidate, col("bucket"))).alias("shard_id"),
            F.min(when(is_candidate, col("depth"))).alias("shard_depth"),
            F.max("bytes").alias("shard_bytes"),
        )
    )


def _hash() -> Column:
    return shiftrightunsigned(xxhash64("doc_id", text_or_empty()), 64 - HASH_BITS)


def _bucket(doc_hash: Column, depth: int) -> Column:
    return shiftright(doc_hash, HASH_BITS - depth) + lit(2**depth)
