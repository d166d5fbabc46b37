"""Primary and foreign key checks, run as Spark jobs since file-based tables don't enforce them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate key values as `key_value` (string) and `n_rows`."""
    counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    violations = counts.filter(isnull(key) | (col("n_rows") > 1))
    return violations.select(col(key).cast("string").alias("key_value"), "n_rows")


def find_orphan_keys(
    df: DataFrame, columns: Sequence[str], dimension: DataFrame, key: str
) -> DataFrame:
    """Find non-null foreign key values in `columns` with no matching `key` in `dimension`.

    Returns `column_name`, `key_value` (string) and `n_rows`. Values are aggregated before the
    join, so each one is joined only once.
    """
    foreign_keys = (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "key_value")
        .dropna()
    )
    counts = foreign_keys.groupBy("column_name", "key_value").agg(
        count("*").alias("n_rows")
    )
    dimension_keys = dimension.select(col(key).alias("key_value")).distinct()
    orphan_keys = counts.join(dimension_keys, "key_value", "left_anti")
    return orphan_keys.select("column_name", col("key_value").cast("string"), "n_rows")
