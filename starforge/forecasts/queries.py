"""Queries that run the models on a data folder and write models and error metrics to `target`."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from starforge.forecasts import market_value, profiles, season
from starforge.sinks.targets import open_warehouse
from starforge.sources.tables import read_table, read_tables

LATEST_SEASON_START = datetime.date(2024, 7, 1)


def result_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime.date = LATEST_SEASON_START,
) -> DataFrame:
    """Forecast home win, draw and away win probabilities for the latest season's games."""
    games = read_table(spark, data_dir, "games")
    return season.result_forecast(games, cutoff, open_warehouse(spark, target))


def goals_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime.date = LATEST_SEASON_START,
) -> DataFrame:
    """Forecast expected home and away goals for the latest season's games."""
    games = read_table(spark, data_dir, "games")
    return season.goals_forecast(games, cutoff, open_warehouse(spark, target))


def market_value_estimate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate each club's market value, for imputing missing values in the club dimension."""
    sources = read_tables(spark, data_dir, "clubs", "games")
    return market_value.market_value_estimate(
        **sources, warehouse=open_warehouse(spark, target)
    )


def club_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster clubs into five playing profiles by goals scored, goals conceded and draw rate."""
    games = read_table(spark, data_dir, "games")
    return profiles.club_clusters(games, open_warehouse(spark, target))
