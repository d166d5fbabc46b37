"""Column expressions for match results, league points and total goals."""

from pyspark.sql import Column
from pyspark.sql.functions import when, zeroifnull

# Result labels stored in the warehouse.
HOME_WIN = "Home Win"
AWAY_WIN = "Away Win"
DRAW = "Draw"

WIN_POINTS = 3
DRAW_POINTS = 1


def match_result(home_goals: Column, away_goals: Column) -> Column:
    """Return the result label. A game with a null goal count is labelled a draw."""
    return (
        when(home_goals > away_goals, HOME_WIN)
        .when(home_goals < away_goals, AWAY_WIN)
        .otherwise(DRAW)
    )


def league_points(margin: Column) -> Column:
    """Return the league points a club earns for its goal difference in one game."""
    return when(margin > 0, WIN_POINTS).when(margin == 0, DRAW_POINTS).otherwise(0)


def total_goals(home_goals: Column, away_goals: Column) -> Column:
    """Sum home and away goals as a bigint, treating nulls as 0."""
    return zeroifnull(home_goals.cast("bigint")) + zeroifnull(away_goals.cast("bigint"))
