"""Queries that run each dimensional operator on the source table used by the warehouse loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starforge.operators import keys
from starforge.operators.conform import Conformance
from starforge.operators.joins import salted_join
from starforge.schemas import GAME_COLUMNS, PLACEHOLDER_NAME, STAGED_GAMES, StarSource
from starforge.sinks.targets import open_warehouse
from starforge.sources.tables import read_table


def conform_schema(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Cast manually entered games to their declared types; quarantine invalid rows in `target`."""
    conformance = _conform_staged_games(spark, data_dir)
    open_warehouse(spark, target).report(
        "quarantined_staged_games", conformance.refused()
    )
    return conformance.accepted("row_id", strict=strict)


def conform_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every manually entered value that fails type validation, with the reason."""
    return _conform_staged_games(spark, data_dir).failures("row_id")


def attach_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null-safe join each game's score to the season of every row with the same game ID."""
    games_df = read_table(spark, data_dir, "games")
    scores_df = games_df.select("game_id", "home_club_goals", "away_club_goals")
    return salted_join(
        scores_df.toDF("match_id", "home_goals", "away_goals"),
        games_df.select(col("game_id").alias("match_id"), "season"),
        ["match_id"],
    )


def player_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, ordered surrogate keys to any number of player IDs."""
    return keys.assign_surrogate_keys(
        read_table(spark, data_dir, "players"), "player_id", "player_key"
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the eight game columns from the games table."""
    return read_table(spark, data_dir, "games").select(*GAME_COLUMNS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the competition columns to match the star schema."""
    competitions_df = read_table(spark, data_dir, "competitions")
    return competitions_df.withColumnsRenamed(StarSource.COMPETITION_RENAMES)


def constant_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's competition ID with a placeholder for the name, which games lack."""
    games_df = read_table(spark, data_dir, "games").select("game_id", "competition_id")
    return games_df.withColumn("competition_name", lit(PLACEHOLDER_NAME))


def distinct_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct competition IDs in the games table, including null."""
    return keys.get_distinct_members(
        read_table(spark, data_dir, "games"), "competition_id"
    )


def sort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons in key assignment order."""
    return keys.get_sorted_members(read_table(spark, data_dir, "games"), "season")


def natural_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use each season value as its natural key, regardless of length."""
    return keys.assign_natural_keys(
        read_table(spark, data_dir, "games"), "season", "season_id"
    )


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, ordered surrogate keys to the competition IDs in the games table."""
    games_df = read_table(spark, data_dir, "games")
    return keys.assign_surrogate_keys(games_df, "competition_id", "competition_key")


def lookup_season_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each game's season."""
    games_df = read_table(spark, data_dir, "games").select("game_id", "season")
    seasons_df = keys.assign_surrogate_keys(games_df, "season", "season_id")
    return keys.lookup_dimension_key(games_df, seasons_df, "season", "season_id")


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the surrogate key for each game's date, excluding games with invalid dates."""
    date_spec = StarSource.GAMES.only("game_id", "date")
    games_df = Conformance(read_table(spark, data_dir, "games"), date_spec).accepted()
    return keys.lookup_dimension_key(
        games_df,
        keys.assign_surrogate_keys(games_df, "date", "date_id"),
        "date",
        "date_id",
    )


def _conform_staged_games(spark: SparkSession, data_dir: str) -> Conformance:
    staged_df = read_table(spark, data_dir, "staged_games")
    return Conformance(staged_df, STAGED_GAMES, missing_tokens=True)
