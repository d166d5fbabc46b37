"""Dimension members and their keys."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from starforge.functions.numbers import is_number, numeric_sort_key
from starforge.operators.joins import null_safe_join
from starforge.operators.windows import with_rank
from starforge.scratch import materialize_with_metrics


class MaterializedMembers(NamedTuple):
    """A materialized column of `size` distinct values; `all_numbers` if all are numeric strings."""

    rows: DataFrame
    size: int
    all_numbers: bool | None = False

    @property
    def order(self) -> list[Column]:
        member = col(self.rows.columns[0])
        sort_keys = [numeric_sort_key(member), member] if self.all_numbers else [member]
        return [sort_key.asc_nulls_last() for sort_key in sort_keys]


def get_distinct_members(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column. Null counts as one member."""
    return df.select(column).distinct()


def get_sorted_members(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct members in key order: ascending, nulls last.

    Strings sort numerically if every member is a number; otherwise, and on ties, by code point.
    """
    members = _materialize_members(get_distinct_members(df, column))
    return members.rows.orderBy(*members.order)


def assign_natural_keys(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return the distinct members, using each value as its natural key."""
    return get_distinct_members(df, column).withColumn(key, col(column))


def assign_surrogate_keys(
    df: DataFrame, column: str, key: str, after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys starting at `after` + 1, in `get_sorted_members` order."""
    return assign_keys_to_materialized(
        _materialize_members(get_distinct_members(df, column)), key, after
    )


def assign_keys_to_materialized(
    members: MaterializedMembers, key: str, after: int = 0
) -> DataFrame:
    """Assign keys as in `assign_surrogate_keys` to members that are already materialized."""
    ranked_df = with_rank(
        members.rows, [], members.order, key, stored_rows=members.size
    )
    return ranked_df.select((col(key) + after).alias(key), *members.rows.columns)


def find_new_members(df: DataFrame, dimension: DataFrame, column: str) -> DataFrame:
    """Return the distinct members of `df` that are missing from `dimension`."""
    return null_safe_join(
        get_distinct_members(df, column), dimension, [column], "left_anti"
    )


def lookup_dimension_key(
    df: DataFrame, dimension: DataFrame, column: str, key: str
) -> DataFrame:
    """Add each row's dimension key. Null matches the null member; unmatched rows get a null key."""
    return null_safe_join(df, dimension.select(column, key), [column])


def _materialize_members(distinct_df: DataFrame) -> MaterializedMembers:
    name, dtype = distinct_df.dtypes[0]
    is_numeric = is_number(col(name)) if dtype == "string" else lit(False)
    df, metrics = materialize_with_metrics(
        distinct_df, size=count("*"), all_numbers=F.min(is_numeric)
    )
    return MaterializedMembers(df, **metrics)
