"""Surrogate-key star schema: a match fact table with season, time, club and competition dimensions.

The builders preserve duplicate rows and null ids; keys are validated when the tables are loaded.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, grouping, substring

from starforge.functions.dates import ISO_DATE_LENGTH, date_parts, weekday_name
from starforge.functions.numbers import is_number
from starforge.functions.text import strip_whitespace
from starforge.operators.conform import Conformance
from starforge.operators.joins import join_dimension_attributes
from starforge.operators.keys import (
    MaterializedMembers,
    lookup_dimension_key,
    assign_keys_to_materialized,
    assign_surrogate_keys,
)
from starforge.schemas import Star, StarSource
from starforge.scratch import materialize_with_count, materialize_with_metrics

GAME_DATES = StarSource.GAMES.only("date")


def build_star(
    games: DataFrame, clubs: DataFrame, competitions: DataFrame
) -> dict[str, DataFrame]:
    """Build all five star schema tables, keyed by name. An invalid date fails the job."""
    return {
        **build_match_tables(games, strict=True),
        "dim_club": dim_club(clubs),
        "dim_competition": dim_competition(competitions),
    }


def build_match_tables(games: DataFrame, strict: bool = False) -> dict[str, DataFrame]:
    """Build the match fact table and its season and time dimensions.

    Surrogate keys are only consistent between tables built from the same games. A single
    aggregation collects the members of both dimensions, and only distinct date strings are parsed.
    """
    is_day = col("is_day")
    raw_members = games.select(_day_part(games).alias("date"), "season")
    grouped = raw_members.groupingSets([["date"], ["season"]], "date", "season")
    members, metrics = materialize_with_metrics(
        grouped.agg((grouping("date") == 0).alias("is_day")),
        n_days=count_if(is_day),
        n_seasons=count_if(~is_day),
        all_numbers=F.min(is_number(col("season"))),
    )
    time_dim = _build_dim_time(members.filter(is_day), metrics["n_days"], strict)
    season_names = members.filter(~is_day).select("season")
    season_dim = assign_keys_to_materialized(
        MaterializedMembers(season_names, metrics["n_seasons"], metrics["all_numbers"]),
        "season_id",
    )
    fact = fact_match(games, time_dim, season_dim, strict)
    return {"fact_match": fact, "dim_season": season_dim, "dim_time": time_dim}


def dim_season(games: DataFrame) -> DataFrame:
    """Return the distinct seasons with surrogate keys 1..N in season order, nulls last."""
    return assign_surrogate_keys(games, "season", "season_id")


def dim_time(games: DataFrame, strict: bool = False) -> DataFrame:
    """Return the distinct match dates with surrogate keys 1..N in date order, nulls last."""
    dates, n_dates = materialize_with_count(
        games.select(_day_part(games).alias("date")).distinct()
    )
    return _build_dim_time(dates, n_dates, strict)


def dim_club(clubs: DataFrame) -> DataFrame:
    """Return each club's id and trimmed name."""
    return clubs.select("club_id", strip_whitespace(col("name")).alias("club_name"))


def dim_competition(competitions: DataFrame) -> DataFrame:
    """Return each competition's id, name and country, with source values unchanged."""
    renamed = competitions.withColumnsRenamed(StarSource.COMPETITION_RENAMES)
    return renamed.select(*Star.DIM_COMPETITION.columns)


def fact_match(
    games: DataFrame, time_dim: DataFrame, season_dim: DataFrame, strict: bool = False
) -> DataFrame:
    """Return one row per game, with date and season replaced by their dimension keys.

    A game with an invalid date is dropped or, if `strict`, fails the job.
    """
    valid_df = Conformance(games, StarSource.GAMES).accepted(strict=strict)
    matches = valid_df.withColumnsRenamed(StarSource.GAME_RENAMES)
    with_keys = lookup_dimension_key(
        lookup_dimension_key(matches, time_dim, "match_date", "date_id"),
        season_dim,
        "season",
        "season_id",
    )
    return with_keys.select(*Star.FACT_MATCH.columns)


def parse_match_dates(games: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each game's `match_date`. An invalid date is dropped or, if `strict`, fails the job."""
    return Conformance(games, GAME_DATES).accepted(strict=strict).toDF("match_date")


def with_calendar_columns(dates: DataFrame) -> DataFrame:
    """Add the year, month, day and weekday of `match_date`."""
    match_date = col("match_date")
    return dates.withColumns(
        {**date_parts(match_date), "day_of_week": weekday_name(match_date)}
    )


def denormalize_matches(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join dimension attributes to the fact table; unmatched clubs or competitions get nulls."""
    fact = tables["fact_match"]
    clubs = tables["dim_club"]
    dimensions = {
        "date_id": tables["dim_time"],
        "season_id": tables["dim_season"],
        "home_club_id": clubs.toDF("home_club_id", "home_club_name"),
        "away_club_id": clubs.toDF("away_club_id", "away_club_name"),
        "competition_id": tables["dim_competition"],
    }
    return join_dimension_attributes(fact, dimensions)


def _build_dim_time(dates: DataFrame, n_dates: int, strict: bool) -> DataFrame:
    return with_calendar_columns(
        assign_keys_to_materialized(
            MaterializedMembers(parse_match_dates(dates, strict), n_dates), "date_id"
        )
    )


def _day_part(games: DataFrame) -> Column:
    """Strip the time component from `date` so that each day has a single representation."""
    is_string = dict(games.dtypes)["date"] == "string"
    return (
        substring("date", 1, ISO_DATE_LENGTH) if is_string else col("date").cast("date")
    )
