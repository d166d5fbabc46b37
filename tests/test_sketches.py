"""Tests that sketch estimates stay within their documented error bounds."""

import bisect
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from starforge import sql
from starforge.quality import queries, sketches
from tests.support.compare import rows, run_sql, source_rows


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    seen = defaultdict(
        lambda: (set(), set(), set()), {(True, None): (set(), set(), set())}
    )
    for game in source_rows(data_dir, "games"):
        pairing = (game["home_club_id"], game["away_club_id"])
        for ids, clubs, pairings in (seen[True, None], seen[False, game["season"]]):
            ids.add(game["game_id"])
            clubs.update(pairing)
            pairings.add(None if None in pairing else pairing)
    estimates = rows(queries.approx_distinct_members(spark, data_dir))
    assert [row[:2] for row in estimates] == rows(list(seen))
    for is_total, season, *counts in estimates:
        exact_counts = [len(values - {None}) for values in seen[is_total, season]]
        assert counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_merged_sketches_do_not_double_count_overlapping_batches(spark):
    def make_batch(start, end):
        return spark.range(start, end).selectExpr(
            "id AS game_id",
            "'2023' AS season",
            "id % 100 AS home_club_id",
            "bigint(null) AS away_club_id",
        )

    first_df, second_df = map(
        sketches.season_sketches, [make_batch(0, 60_000), make_batch(40_000, 100_000)]
    )
    for _, _, *counts in rows(
        sketches.estimate_distinct_counts(first_df.union(second_df))
    ):
        assert counts == pytest.approx([100_000, 100, 0], rel=0.05)


def assert_frequent_items(result_df, counts, total):
    estimates = {
        (column, value): estimate for column, value, estimate in rows(result_df)
    }
    assert {
        key for key, count in counts.items() if count > 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.005 * total
            and abs(estimate - counts[key]) <= 0.005 * total
        )


def test_finds_all_frequent_keys(spark, data_dir):
    games = source_rows(data_dir, "games")
    columns = ("competition_id", "season", "home_club_id", "away_club_id")
    counts = Counter(
        (c, str(game[c])) for game in games for c in columns if game[c] is not None
    )
    assert_frequent_items(
        queries.approx_frequent_keys(spark, data_dir), counts, len(games)
    )


def test_finds_frequent_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = (
        when(bucket < 11, -1)
        .when(bucket < 15, -2)
        .when(bucket < 400, None)
        .otherwise(col("id"))
    )
    result_df = sketches.find_frequent_keys(
        spark.range(300_000).select(key.alias("k")), ["k"]
    )
    assert_frequent_items(
        result_df, Counter({("k", "-1"): 3300, ("k", "-2"): 1200}), 300_000
    )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    statement = f"SELECT snapshot_date, {sql.number('total_market_value')} FROM {sql.UNIQUE_CLUB_SNAPSHOTS}"
    values = defaultdict(list)
    for day, value in rows(run_sql(data_dir, statement)):
        if value is not None:
            values[day].append(value)
    actual = rows(queries.approx_market_value_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (day, p) for day in values for p in sketches.PERCENTS
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], row[3]))
    for day, percent, n, value in actual:
        min_rank = bisect.bisect_left(values[day], value) + 1
        max_rank = bisect.bisect(values[day], value)
        assert n == len(values[day]) and min_rank <= max_rank
        assert min_rank - 0.01 * n - 1 <= n * percent / 100 <= max_rank + 0.01 * n + 1
