"""Approximate statistics from fixed-size sketches, built in one scan without shuffling raw rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from starforge.functions.numbers import to_double
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.frames import explode_variants, named

# 2^14 HyperLogLog registers give a standard error of 0.8% in about 8 KB.
LOG2_REGISTERS = 14
# Tracking this many values keeps the count error below 0.05% of the total row count.
TRACKED_VALUES = 4000
MERGE_GROUPS = 256
PERCENTS = (10, 25, 50, 75, 90, 99)
# The reciprocal of a quantile's maximum relative rank error.
QUANTILE_ACCURACY = 1000

_SKETCHES = ("games", "clubs", "pairings")


def season_sketches(games: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of games, clubs and home/away pairings per season."""
    home = col("home_club_id")
    away = col("away_club_id")
    pairing = when(home.isNotNull() & away.isNotNull(), concat_ws(" ", home, away))
    build_sketch = partial(hll_sketch_agg, lgConfigK=LOG2_REGISTERS)
    return games.groupBy("season").agg(
        build_sketch("game_id").alias("games"),
        hll_union(build_sketch(home), build_sketch(away)).alias("clubs"),
        build_sketch(pairing).alias("pairings"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-season and overall distinct counts by merging `season_sketches` across loads."""
    estimates = named(
        {f"n_{name}": hll_sketch_estimate(hll_union_agg(name)) for name in _SKETCHES}
    )
    per_season = sketches.groupBy(lit(False).alias("is_total"), "season").agg(
        *estimates
    )
    overall = sketches.agg(lit(True).alias("is_total"), *estimates)
    return per_season.unionByName(overall, allowMissingColumns=True)


def find_frequent_keys(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find each column's non-null values whose relative frequency exceeds `support`.

    False positives may appear at frequencies down to half of `support`. `n_rows` is an estimate.
    """
    if not 0.002 <= support <= 1:
        raise ValueError("The sketches can only tell shares of 0.2% and more apart.")

    def estimate_top_k(column: str) -> dict[str, Column]:
        top_k = call_function(
            "approx_top_k_estimate", col(column), lit(int(2 / support))
        )
        value_counts = top_k.cast("array<struct<key_value: string, n_rows: bigint>>")
        return {"column_name": lit(column), "found": value_counts}

    def build_aggregations(function_name: str, *args: Column) -> list[Column]:
        return named(
            {name: call_function(function_name, col(name), *args) for name in columns}
        )

    # Merge in two stages so that no single task receives a sketch from every input partition.
    partial_sketches = df.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        count("*").alias("_total"),
        *build_aggregations("approx_top_k_accumulate", lit(TRACKED_VALUES)),
    )
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("_total").alias("_total"), *build_aggregations("approx_top_k_combine")
    )
    return (
        merged.select("_total", explode_variants(*map(estimate_top_k, columns)))
        .select("_total", "column_name", inline("found"))
        .filter(
            isnotnull("key_value") & (col("n_rows") > 0.75 * support * col("_total"))
        )
        .drop("_total")
    )


def estimate_market_value_quantiles(
    snapshots: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate market value percentiles per snapshot, ignoring non-numeric values."""
    clubs = drop_duplicates_and_conflicts(
        snapshots,
        "club_id",
        "snapshot_date",
        value=to_double(col("total_market_value")),
    )
    quantiles = percentile_approx(
        "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    snapshot_stats = (
        clubs.dropna(subset="value")
        .groupBy("snapshot_date")
        .agg(count("*").alias("n_values"), quantiles.alias("market_value"))
    )
    exploded_quantiles = inline(
        arrays_zip(lit(list(percentiles)).alias("percent"), "market_value")
    )
    return snapshot_stats.select(
        "snapshot_date", "n_values", exploded_quantiles
    ).select("snapshot_date", "percent", "n_values", "market_value")
