"""Shared views of the source tables, used by reports, ratings and forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from starforge.functions.dates import to_day
from starforge.functions.numbers import to_double
from starforge.functions.results import league_points
from starforge.functions.text import strip_whitespace
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.frames import explode_variants


def unique_games(games: DataFrame) -> DataFrame:
    """Deduplicate games, drop those with conflicting rows and add a nullable `match_date`."""
    return drop_duplicates_and_conflicts(
        games, "game_id", match_date=to_day(col("date"))
    )


def club_names(clubs: DataFrame) -> DataFrame:
    """Return `club_id` and the trimmed `club_name` for each club without conflicting rows."""
    deduped_df = drop_duplicates_and_conflicts(
        clubs, "club_id", club_name=strip_whitespace(col("name"))
    )
    return deduped_df.select("club_id", "club_name")


def market_value() -> Column:
    """Return a club's `total_market_value` if it is a positive number, otherwise null."""
    value = to_double(col("total_market_value"))
    return when(value > 0, value)


def has_two_clubs() -> Column:
    """Check whether the home and away clubs are different."""
    return col("home_club_id") != col("away_club_id")


def is_scored() -> Column:
    """Check whether both goal counts are present and non-negative."""
    return (col("home_club_goals") >= 0) & (col("away_club_goals") >= 0)


def valid_games(games: DataFrame, dated: bool = False) -> DataFrame:
    """Return deduplicated games with distinct clubs and a score. `dated` also requires a date."""
    valid_df = unique_games(games).filter(has_two_clubs() & is_scored())
    return valid_df.filter(isnotnull("match_date")) if dated else valid_df


def unpivot_home_away(games: DataFrame) -> DataFrame:
    """Unpivot each game into two rows, one per club.

    Adds `club_id`, `opponent_id`, `at_home`, `goals_for`, `goals_against`, `margin` and `points`.
    """

    def build_side_columns(side: str, opponent_side: str) -> dict[str, Column]:
        return {
            "club_id": col(f"{side}_club_id"),
            "opponent_id": col(f"{opponent_side}_club_id"),
            "at_home": lit(side == "home"),
            "goals_for": col(f"{side}_club_goals").cast("bigint"),
            "goals_against": col(f"{opponent_side}_club_goals").cast("bigint"),
        }

    margin = col("goals_for") - col("goals_against")
    unpivoted_df = games.select(
        "*",
        explode_variants(
            build_side_columns("home", "away"), build_side_columns("away", "home")
        ),
    )
    return unpivoted_df.withColumns({"margin": margin, "points": league_points(margin)})


def pairings(games: DataFrame) -> DataFrame:
    """Add `club_a`, `club_b`, `a_goals` and `b_goals`, ordering clubs by id rather than by venue."""
    home_is_first = col("home_club_id") <= col("away_club_id")

    def choose_column(if_home_first: str, otherwise: str) -> Column:
        return when(home_is_first, col(if_home_first)).otherwise(col(otherwise))

    return games.withColumns(
        {
            "club_a": choose_column("home_club_id", "away_club_id"),
            "club_b": choose_column("away_club_id", "home_club_id"),
            "a_goals": choose_column("home_club_goals", "away_club_goals"),
            "b_goals": choose_column("away_club_goals", "home_club_goals"),
        }
    )
