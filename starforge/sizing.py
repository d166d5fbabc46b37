"""Scale task counts with row counts so that per-task memory stays bounded as tables grow.

Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
count. Narrow rows take 10 to 50 times their compressed size in a sort or a hash table.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession

from starforge.session import session_settings, get_shuffle_partitions

ROWS_PER_TASK = 500_000
_SHUFFLED_ROW_BYTES = 16


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for up to `ROWS_PER_TASK` rows each and at least one task per core."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def compute_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the shuffle partition count, increased if partitions would exceed `ROWS_PER_TASK`."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), get_shuffle_partitions(spark))


def repartition_by_keys(rows: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Hash-partition large inputs for windows and aggregations whose keys include `keys`.

    `n_rows` is an upper bound on the row count.
    """
    if n_rows <= ROWS_PER_TASK:
        return rows
    return rows.repartition(compute_task_count(rows.sparkSession, n_rows), *keys)


def repartition_by_range(
    rows: DataFrame, order: Sequence[Column | str], n_rows: int
) -> DataFrame:
    """Range-partition a DataFrame of at most `n_rows` rows by `order`."""
    if n_rows <= ROWS_PER_TASK:
        return rows.repartitionByRange(*order)
    return rows.repartitionByRange(
        compute_task_count(rows.sparkSession, n_rows), *order
    )


def bounded_partition_size(spark: SparkSession, n_rows: int) -> AbstractContextManager:
    """Return a context manager that sizes scan and shuffle partitions for `n_rows` rows."""
    if n_rows <= ROWS_PER_TASK:
        return nullcontext()
    conf = {
        "spark.sql.files.minPartitionNum": compute_task_count(spark, n_rows),
        "spark.sql.shuffle.partitions": compute_partition_count(spark, n_rows),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": ROWS_PER_TASK
        * _SHUFFLED_ROW_BYTES,
    }
    return session_settings(spark, {key: str(value) for key, value in conf.items()})
