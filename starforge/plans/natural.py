"""Natural-key star schema: a match fact table with result labels, and five dimensions.

The builders keep duplicate rows and null ids; keys are validated at load time. A row with a value
that does not conform to its declared type is dropped or, if `strict`, fails the job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starforge.functions.results import match_result
from starforge.operators.conform import Conformance
from starforge.operators.joins import join_dimension_attributes
from starforge.operators.keys import get_distinct_members, assign_natural_keys
from starforge.schemas import PLACEHOLDER_NAME, NaturalSource


def build_natural_star(
    games: DataFrame, players: DataFrame, clubs: DataFrame
) -> dict[str, DataFrame]:
    """Build all six tables, keyed by name. Any invalid value fails the job."""
    return {
        "fact_matches": fact_matches(games, strict=True),
        "dim_time": dim_time(games, strict=True),
        "dim_season": dim_season(games, strict=True),
        "dim_players": dim_players(players, strict=True),
        "dim_clubs": dim_clubs(clubs, strict=True),
        "dim_competitions": dim_competitions(games, strict=True),
    }


def fact_matches(games: DataFrame, strict: bool = False) -> DataFrame:
    """Build the match fact table with string ids, day-level dates and the result label."""
    return with_result(Conformance(games, NaturalSource.GAMES).accepted(strict=strict))


def dim_time(games: DataFrame, strict: bool = False) -> DataFrame:
    """Build the time dimension from the distinct match dates."""
    return assign_natural_keys(
        _select_valid_values(games, "date", strict), "date", "time_id"
    )


def dim_season(games: DataFrame, strict: bool = False) -> DataFrame:
    """Build the season dimension from the distinct seasons."""
    return assign_natural_keys(
        _select_valid_values(games, "season", strict), "season", "season_id"
    )


def dim_competitions(games: DataFrame, strict: bool = False) -> DataFrame:
    """Build the competition dimension from `games`. This model has no source for the names."""
    ids = get_distinct_members(
        _select_valid_values(games, "competition_id", strict), "competition_id"
    )
    return ids.withColumn("competition_name", lit(PLACEHOLDER_NAME))


def dim_players(players: DataFrame, strict: bool = False) -> DataFrame:
    """Build the player dimension with id, name, country of birth and citizenship unchanged."""
    return Conformance(players, NaturalSource.PLAYERS).accepted(strict=strict)


def dim_clubs(clubs: DataFrame, strict: bool = False) -> DataFrame:
    """Build the club dimension with string ids; name, market value and squad size are unchanged."""
    return Conformance(clubs, NaturalSource.CLUBS).accepted(strict=strict)


def with_result(games: DataFrame) -> DataFrame:
    """Add the `result` label."""
    label = match_result(col("home_club_goals"), col("away_club_goals"))
    return games.withColumn("result", label)


def denormalize_matches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join dimension attributes onto the fact table. Unmatched clubs get null names."""
    clubs = tables["dim_clubs"].select("club_id", "name")
    dimensions = {
        "date": tables["dim_time"],
        "season": tables["dim_season"],
        "competition_id": tables["dim_competitions"],
        "home_club_id": clubs.toDF("home_club_id", "home_club_name"),
        "away_club_id": clubs.toDF("away_club_id", "away_club_name"),
    }
    return join_dimension_attributes(tables["fact_matches"], dimensions)


def _select_valid_values(games: DataFrame, column: str, strict: bool) -> DataFrame:
    return Conformance(games, NaturalSource.GAMES.only(column)).accepted(strict=strict)
