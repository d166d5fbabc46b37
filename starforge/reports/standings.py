"""Final and daily league standings. A null competition or season forms its own group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from starforge.matches import valid_games, unpivot_home_away
from starforge.operators.joins import null_safe_join
from starforge.operators.windows import split_by_group_size, with_rank
from starforge.scratch import materialize, materialize_with_count
from starforge.sizing import bounded_partition_size, repartition_by_keys

LEAGUE_KEYS = ("competition_id", "season")

_LEVELS_PER_ROW = 4096


def league_table(games: DataFrame) -> DataFrame:
    """Return each club's totals and position per competition and season.

    Clubs are ranked by points, goal difference and goals scored; full ties share a position.
    """
    margin = col("margin")
    club_totals = (
        unpivot_home_away(valid_games(games))
        .groupBy(*LEAGUE_KEYS, "club_id")
        .agg(
            count("*").alias("played"),
            count_if(margin > 0).alias("won"),
            count_if(margin == 0).alias("drawn"),
            count_if(margin < 0).alias("lost"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
            F.sum("points").alias("points"),
        )
    )
    goal_difference = col("goals_for") - col("goals_against")
    rank_order = [desc("points"), goal_difference.desc(), desc("goals_for")]
    return with_rank(club_totals, LEAGUE_KEYS, rank_order, "position")


def standings_by_day(games: DataFrame) -> DataFrame:
    """Return each club's running totals and position by points after each of its match days.

    Points never decrease, so a club that exceeds a point level stays above it. The number of clubs
    ahead of one with p points is therefore a running count of the clubs that have exceeded level
    p. This is linear in the number of games, whereas comparing clubs pairwise would be quadratic.

    A league that fits in one task is computed with a single shuffle. A larger one is partitioned
    by club to compute totals and by point level to compute positions.
    """
    with bounded_partition_size(games.sparkSession, 2 * games.count()):
        club_games = unpivot_home_away(valid_games(games, dated=True))
        results, n_results = materialize_with_count(
            club_games.select(*LEAGUE_KEYS, "club_id", "match_date", "margin", "points")
        )
        small, large = split_by_group_size(results, LEAGUE_KEYS, n_results)
        standings = _compute_standings_by_league(
            repartition_by_keys(small, LEAGUE_KEYS, n_results)
        )
        return (
            standings
            if large is None
            else standings.unionByName(_compute_large_league_standings(large))
        )


def _compute_standings_by_league(results: DataFrame) -> DataFrame:
    daily_totals = _compute_daily_club_totals(results)
    level = col("level")
    points = col("points")
    return (
        _explode_point_levels(daily_totals)
        .withColumn("position", _league_position((level < points).cast("int")))
        .filter(level == points)
        .select(*daily_totals.drop("won").columns, "position")
    )


def _compute_large_league_standings(results: DataFrame) -> DataFrame:
    daily_totals = materialize(_compute_daily_club_totals(results))
    level = col("level")
    points = col("points")
    positions = materialize(
        _explode_point_levels(daily_totals)
        .groupBy(*LEAGUE_KEYS, "level", "match_date")
        .agg(
            count_if(level < points).alias("passed"),
            bool_or(level == points).alias("asked"),
        )
        .withColumn("position", _league_position(col("passed")))
        .filter("asked")
        .select(*LEAGUE_KEYS, level.alias("points"), "match_date", "position")
    )
    return null_safe_join(
        daily_totals.drop("won"), positions, ["match_date", "points", *LEAGUE_KEYS]
    )


def _compute_daily_club_totals(results: DataFrame) -> DataFrame:
    """Return each club's running totals per match day; `won` holds the points earned that day."""
    running_window = Window.partitionBy("club_id", *LEAGUE_KEYS).orderBy("match_date")
    return (
        results.groupBy(*LEAGUE_KEYS, "club_id", "match_date")
        .agg(
            count("*").alias("games"),
            F.sum("points").alias("won"),
            F.sum("margin").alias("net"),
        )
        .select(
            *LEAGUE_KEYS,
            "club_id",
            "match_date",
            F.sum("games").over(running_window).alias("played"),
            F.sum("won").over(running_window).alias("points"),
            F.sum("net").over(running_window).alias("goal_difference"),
            "won",
        )
    )


def _league_position(n_passed: Column) -> Column:
    return 1 + F.sum(n_passed).over(
        Window.partitionBy(*LEAGUE_KEYS, "level").orderBy("match_date")
    )


def _explode_point_levels(daily_totals: DataFrame) -> DataFrame:
    """Explode each row into one per `level`, from the day's opening to closing points, inclusive.

    Explodes in two steps, by chunk and then by level, to keep the arrays small for large ranges.
    """
    min_level = col("points") - col("won")
    max_level = col("points")
    chunk_start = col("start")
    chunk_starts = sequence(min_level, max_level, lit(_LEVELS_PER_ROW))
    levels = sequence(chunk_start, least(chunk_start + _LEVELS_PER_ROW - 1, max_level))
    return daily_totals.withColumn("start", explode(chunk_starts)).withColumn(
        "level", explode(levels)
    )
