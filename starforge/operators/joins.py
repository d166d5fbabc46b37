"""Lookups and joins, including a salted join for skewed many-to-many keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from starforge.scratch import materialize_with_count
from starforge.session import get_shuffle_partitions

ROWS_PER_SALT = 500
MAX_ID_RANGES = 64
_ID_CELL_BITS = 12
# Smaller id gaps don't span a full page, so the scan would have nothing to skip.
_MIN_ID_GAP = 2_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on same-named keys with null-safe equality. Supports inner, left, semi and anti joins.

    Spark chooses between a broadcast join and a shuffle join based on the input sizes.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_dimension_attributes(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left join dimension attributes onto `fact`. `dimensions` maps each join key to its table."""
    columns = list(fact.columns)
    for key, dimension in dimensions.items():
        fact = fact.join(dimension, key, "left")
        columns += [name for name in dimension.columns if name != key]
    return fact.select(*columns)


def filter_by_batch_ids(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return rows whose integer `key` is in `batch`, with data skipping if `table` is sorted by it.

    The batch ids are summarized as at most `MAX_ID_RANGES` ranges, which let the scan skip files
    and pages. The ranges are merged from a few thousand buckets, regardless of batch size.
    """
    min_id, max_id = batch.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return table.limit(0)
    shift = max(0, (max_id - min_id).bit_length() - _ID_CELL_BITS)
    ids = batch.select(key).dropna()
    bucket = shiftright(key, shift)
    buckets = sorted(
        row[1:] for row in ids.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    gaps = {i: buckets[i][0] - buckets[i - 1][1] for i in range(1, len(buckets))}
    split_candidates = sorted(
        (i for i in gaps if gaps[i] > _MIN_ID_GAP), key=gaps.get, reverse=True
    )
    splits = [0, *sorted(split_candidates[: MAX_ID_RANGES - 1]), len(buckets)]
    ranges = [
        (buckets[start][0], buckets[stop - 1][1])
        for start, stop in zip(splits, splits[1:])
    ]
    return table.filter(_build_range_predicate(col(key), ranges)).join(
        ids, key, "left_semi"
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a left or inner `null_safe_join`, salting hot keys to spread their output across tasks.

    A key with k rows on each side produces k * k rows from an input too small for Spark to detect
    skew. For hot keys, the left rows are salted and the right rows are replicated for every salt.
    """
    counts = left.groupBy(*keys).count().filter(col("count") > rows_per_salt)
    hot_keys, n_hot_keys = materialize_with_count(
        counts.select(*keys, ceil(col("count") / rows_per_salt).alias("_salts"))
    )
    if not n_hot_keys:
        return null_safe_join(left, right, keys, how)

    unsalted_result = null_safe_join(
        null_safe_join(left, hot_keys, keys, "left_anti"),
        null_safe_join(right, hot_keys, keys, "left_anti"),
        keys,
        how,
    )
    salted_left = _assign_salt(
        null_safe_join(left, hot_keys, keys, "inner"), rows_per_salt
    )
    replicated_right = (
        null_safe_join(right, hot_keys, keys, "inner")
        .withColumn("_salt", explode(sequence(lit(0), col("_salts") - 1)))
        .drop("_salts")
    )
    salted_result = _repartition_by_salted_key(salted_left, keys).join(
        _repartition_by_salted_key(replicated_right, keys).drop(*keys),
        "_salted_key",
        how,
    )
    return unsalted_result.unionByName(salted_result.drop("_salted_key"))


def _build_range_predicate(value: Column, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a binary search predicate over sorted ranges that can be pushed down to Parquet."""
    in_bounds = value.between(ranges[0][0], ranges[-1][1])
    mid = len(ranges) // 2
    if not mid:
        return in_bounds
    return in_bounds & (
        _build_range_predicate(value, ranges[:mid])
        | _build_range_predicate(value, ranges[mid:])
    )


def _repartition_by_salted_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by keys and salt, with an explicit partition count to prevent AQE coalescing.

    The keys and salt are packed into a struct because struct equality treats null fields as equal,
    whereas a null-safe join condition would trigger another shuffle.
    """
    keyed_df = df.withColumn("_salted_key", struct(*keys, "_salt")).drop("_salt")
    return keyed_df.repartition(get_shuffle_partitions(df.sparkSession), "_salted_key")


def _assign_salt(df: DataFrame, rows_per_salt: int) -> DataFrame:
    """Replace `_salts` with a `_salt` in [0, `_salts`) that is deterministic across task retries.

    The salt is a hash of the row. Identical rows are counted and split into chunks that are hashed
    separately, so duplicates are also spread across salts.
    """
    chunks = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_first", explode(sequence(lit(0), col("_copies") - 1, lit(rows_per_salt)))
        )
    )
    salt = pmod(xxhash64(*df.columns, "_first"), col("_salts"))
    chunk_size = least(col("_copies") - col("_first"), lit(rows_per_salt)).cast("int")
    salted_df = chunks.withColumn("_salt", explode(array_repeat(salt, chunk_size)))
    return salted_df.drop("_salts", "_copies", "_first")
