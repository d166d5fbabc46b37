"""Compute exact column statistics for source tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, isnull, length, lit, when
from pyspark.sql.types import IntegralType, StructField

from starforge.operators.frames import explode_variants, quoted, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, and integer range or max string length.

    Each table is scanned once. Grouping by column and value distributes the shuffle across values,
    and partial aggregation means a frequent value is shuffled only once per task.
    """
    return union_all(
        _profile_table(table_name, df) for table_name, df in tables.items()
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    cells = df.select(
        explode_variants(
            *(
                _build_cell_columns(index, field)
                for index, field in enumerate(df.schema)
            )
        )
    )
    value_counts = cells.groupBy("position", "number", "text").agg(
        count("*").alias("n")
    )
    # Add a zero-count row per column so that empty tables are still profiled.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).select(
        col("id").cast("int").alias("position"), lit(0).alias("n")
    )
    is_null = isnull("number") & isnull("text")
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            lit(table_name).alias("table_name"),
            get(lit(df.columns), "position").alias("column_name"),
        )
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(is_null, col("n"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).alias("max_length"),
        )
    )


def _build_cell_columns(position: int, field: StructField) -> dict[str, Column]:
    value = quoted(field.name)
    null_value = lit(None)
    number, text = (
        (value, null_value)
        if isinstance(field.dataType, IntegralType)
        else (null_value, value)
    )
    return {
        "position": lit(position),
        "number": number.cast("bigint"),
        "text": text.cast("string"),
    }
