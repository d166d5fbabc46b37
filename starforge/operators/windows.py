"""Skew-tolerant window functions for groups that may be too large for one task.

A standard window sends a whole group to one task. Here, groups are counted first, and those with
more than half the average rows per task are range-partitioned into slices by their sort order. The
window runs within each slice, and a one-row summary carries state forward from preceding slices.
The task count scales with the row count, so rows per task don't grow with the table.

Two datasets are broadcast, both bounded by the task count regardless of the data: the keys of the
large groups, and the summaries, since only one group can cross each slice boundary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    flatten,
    lag,
    lit,
    reverse,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    zeroifnull,
)

from starforge.operators.frames import named
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, materialize_with_count
from starforge.sizing import (
    repartition_by_range,
    repartition_by_keys,
    compute_partition_count,
)

# Groups with at most this many rows are never worth slicing.
SINGLE_TASK_ROWS = 50_000

Order = Sequence[Column | str]


def with_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    name: str,
    stored_rows: int | None = None,
) -> DataFrame:
    """Add a bigint rank: 1 plus the number of rows in the group that sort strictly earlier.

    Without ties, this numbers the rows 1..N. Without keys, the whole table is one group.
    If `rows` is already materialized, pass its row count as `stored_rows` to avoid a copy.
    """
    slices = _GroupSlices(rows, keys, order, stored_rows)
    rank = F.rank().over(slices.within).cast("bigint")
    if slices.large is None:
        return slices.rows.select(*rows.columns, rank.alias(name))
    slice_sizes_df = slices.large.groupBy(*slices.keys).count()
    with_offsets_df = slices.carry(
        slice_sizes_df, _before=F.sum("count").over(slices.earlier())
    )
    return with_offsets_df.select(
        *rows.columns, (zeroifnull("_before") + rank).alias(name)
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    stored_rows: int | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add a running total per group for each non-null amount, including the current row."""
    slices = _GroupSlices(rows, keys, order, stored_rows)
    running_window = slices.within.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    if slices.large is None:
        return slices.rows.select(*rows.columns, *named(totals))
    slice_sums_df = slices.large.groupBy(*slices.keys).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = {
        f"_before_{name}": F.sum(name).over(slices.earlier()) for name in amounts
    }
    totals = {
        name: zeroifnull(f"_before_{name}") + total for name, total in totals.items()
    }
    return slices.carry(slice_sums_df, **offsets).select(*rows.columns, *named(totals))


def with_preceding_values(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    n: int,
    name: str,
) -> DataFrame:
    """Add an array of the non-null `value` from the group's previous `n` rows, oldest first.

    The `order` columns are sorted ascending and must have no ties within a group.
    """
    slices = _GroupSlices(rows, keys, order)
    lags = F.array(
        *(lag(value, offset).over(slices.within) for offset in range(n, 0, -1))
    )
    n_preceding = row_number().over(slices.within) - 1
    preceding = _array_tail(col("_lags"), col("_available"))
    source_df = slices.rows
    if slices.large is not None:
        descending_window = Window.partitionBy(*slices.keys).orderBy(*map(desc, order))
        sorted_tail = sort_array(collect_list(struct("_place", value)), asc=False)
        slice_tails_df = (
            slices.large.withColumn("_place", row_number().over(descending_window))
            .filter(col("_place") <= n)
            .groupBy(*slices.keys)
            .agg(sorted_tail[value].alias("_tail"))
        )
        previous_tails = flatten(collect_list("_tail").over(slices.earlier(n)))
        source_df = slices.carry(slice_tails_df, _inherited=previous_tails)
        preceding = _array_tail(
            concat(coalesce("_inherited", F.array()), preceding), lit(n)
        )
    lagged_df = source_df.withColumns({"_lags": lags, "_available": n_preceding})
    return lagged_df.select(*rows.columns, preceding.alias(name))


def _array_tail(array: Column, n: Column) -> Column:
    return reverse(F.slice(reverse(array), 1, n))


class _GroupSlices:
    """Sliced groups: `rows` holds all rows, and `large` those of large groups (None if absent).

    `keys` identifies a slice: the group keys plus, if any group is large, a `_slice` number that
    is non-decreasing in the group's sort order. Tied rows share a slice.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        stored_rows: int | None = None,
    ):
        if stored_rows is None:
            rows, stored_rows = materialize_with_count(rows)
        small_groups_df, self.large = split_by_group_size(rows, keys, stored_rows)
        self._group = keys
        self.keys = keys
        self.rows = rows
        if self.large is not None:
            # Range boundaries are sampled, so materialize the slices before relying on them.
            partitioned_df = repartition_by_range(
                self.large, [*keys, *order], stored_rows
            )
            self.large = materialize(
                partitioned_df.withColumn("_slice", spark_partition_id())
            )
            self.rows = self.large.unionByName(
                small_groups_df.withColumn("_slice", lit(0))
            )
            self.keys = [*keys, "_slice"]
        elif not keys:
            # The table is known to be small, so coalesce it into one slice to avoid a shuffle.
            self.rows = rows.coalesce(1).withColumn("_slice", spark_partition_id())
            self.keys = ["_slice"]
        self.rows = repartition_by_keys(self.rows, self.keys, stored_rows)
        self.within = Window.partitionBy(*self.keys).orderBy(*order)

    def earlier(self, limit: int | None = None) -> WindowSpec:
        """Return a window over a group's preceding slice summaries, or the last `limit` of them."""
        frame_start = -limit if limit else Window.unboundedPreceding
        return (
            Window.partitionBy(*self._group)
            .orderBy("_slice")
            .rowsBetween(frame_start, -1)
        )

    def carry(self, summaries_df: DataFrame, **carry_columns: Column) -> DataFrame:
        """Join values from preceding slices onto the rows; null in a group's first slice."""
        has_previous_slice = count("*").over(self.earlier()) > 0
        carry_df = summaries_df.select(
            *self.keys, has_previous_slice.alias("_continues"), *named(carry_columns)
        )
        lookup_df = carry_df.filter("_continues").drop("_continues")
        return null_safe_join(self.rows, broadcast(lookup_df), self.keys)


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], n_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and larger groups (None if there are none)."""
    max_group_size = max(
        SINGLE_TASK_ROWS,
        n_rows // (2 * compute_partition_count(rows.sparkSession, n_rows)),
    )
    if n_rows <= max_group_size:
        return rows, None
    if not keys:
        return rows.limit(0), rows
    group_sizes_df = rows.groupBy(*keys).count()
    large_keys_df, n_large = materialize_with_count(
        group_sizes_df.filter(col("count") > max_group_size).select(*keys)
    )
    if not n_large:
        return rows, None
    return (
        null_safe_join(rows, broadcast(large_keys_df), keys, "left_anti"),
        null_safe_join(rows, broadcast(large_keys_df), keys, "left_semi"),
    )
