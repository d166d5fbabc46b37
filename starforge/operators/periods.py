"""SCD Type 2 validity periods: `valid_from` is inclusive, `valid_to` is exclusive or null.

Windows are partitioned by dimension member, so each partition has at most one row per export.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)


def collect_export_dates(df: DataFrame, column: str) -> list[datetime.date]:
    """Collect a column's sorted distinct dates. The result is small: at most one export per day."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def get_next_date(date: Column, dates: Sequence[datetime.date]) -> Column:
    """Return the date after `date` in the sorted `dates`, which must contain it; null if last."""
    date_array = lit(list(dates)).cast("array<date>")
    return get(date_array, array_position(date_array, date).cast("int"))


def build_scd2_versions(
    snapshots: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from snapshot rows, dated by `valid_from`.

    Each change in `tracked_columns` starts a `version`, numbered from 1 and valid until the next.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    values = struct(*tracked_columns)
    flagged_df = snapshots.withColumn(
        "_same", values.eqNullSafe(lag(values).over(window))
    )
    return flagged_df.filter(~col("_same")).select(
        key,
        row_number().over(window).alias("version"),
        *tracked_columns,
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )


def merge_adjacent_periods(
    periods: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Merge each member's contiguous periods that have the same values in `tracked_columns`."""
    window = Window.partitionBy(key).orderBy("valid_from")
    start_state = struct(col("valid_from").alias("at"), *tracked_columns)
    end_state = struct(col("valid_to").alias("at"), *tracked_columns)
    is_new_version = ~start_state.eqNullSafe(lag(end_state).over(window))
    return (
        periods.withColumn("_opens", is_new_version.cast("int"))
        .withColumn("_version", F.sum("_opens").over(window))
        .groupBy(key, "_version", *tracked_columns)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("_version")
    )


def join_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Join each row to its key's version as of `date_column`, with nulls if none was valid."""
    has_started = col(date_column) >= col("valid_from")
    not_expired = isnull("valid_to") | (col(date_column) < col("valid_to"))
    condition = (col(key) == col("_member")) & has_started & not_expired
    joined_df = df.join(versions.withColumnRenamed(key, "_member"), condition, "left")
    return joined_df.drop("_member", "valid_from", "valid_to")
