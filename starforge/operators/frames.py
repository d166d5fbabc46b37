"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending `label_column` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def empty_frame(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(ddl)
    ]
    return spark.range(0).select(*columns).limit(0)


def literal_frame(spark: SparkSession, rows: Sequence[Sequence], ddl: str) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as job metrics, without a Python worker."""
    if not rows:
        return empty_frame(spark, ddl)
    fields = StructType.fromDDL(ddl).fields

    def to_literals(row: Sequence) -> dict[str, Column]:
        return {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(fields, row)
        }

    return spark.range(1, numPartitions=1).select(
        explode_variants(*map(to_literals, rows))
    )


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def explode_variants(*variants: Mapping[str, Column]) -> Column:
    """Build a generator that emits one row per variant. Unlike a union, it scans the input once."""
    return inline(array(*(struct(*named(variant)) for variant in variants)))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
