"""Forecast games on or after a cutoff date with a model trained only on earlier games."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, count, isnotnull, lit, log, when

from starforge.forecasts.goals import GoalsModel
from starforge.matches import has_two_clubs, is_scored, unique_games
from starforge.scratch import materialize
from starforge.sinks.warehouse import Warehouse

_HOME_AWAY_COLUMNS = (
    "home_club_id",
    "away_club_id",
    "home_club_goals",
    "away_club_goals",
)


def goals_forecast(
    games: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> DataFrame:
    """Forecast expected home and away goals.

    Records the mean squared error on holdout games that have a score in `goals_forecast_error`,
    along with that of a baseline that always predicts the training means.
    """
    model, fixtures = _fit_and_store_model(games, cutoff, warehouse)
    forecast_df = model.expected_goals(fixtures)

    def mse(home: Column | float, away: Column | float) -> Column:
        sq_error = (col("home_club_goals") - home) ** 2 + (
            col("away_club_goals") - away
        ) ** 2
        return avg(sq_error / 2)

    metrics_df = forecast_df.filter(is_scored()).agg(
        count("*").alias("games"),
        mse(col("expected_home_goals"), col("expected_away_goals")).alias("model"),
        mse(model.averages.home_goals, model.averages.away_goals).alias("baseline"),
    )
    warehouse.record("goals_forecast_error", metrics_df)
    return forecast_df.select("game_id", "expected_home_goals", "expected_away_goals")


def result_forecast(
    games: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> DataFrame:
    """Forecast home win, draw and away win probabilities.

    Records the mean log loss on holdout games that have a score in `result_forecast_log_loss`,
    along with that of a baseline that always predicts the training result frequencies.
    """
    model, fixtures = _fit_and_store_model(games, cutoff, warehouse)
    forecast_df = model.result_probabilities(fixtures)
    home = col("home_club_goals")
    away = col("away_club_goals")
    priors = model.averages

    def log_loss(
        p_home: Column | float, p_draw: Column | float, p_away: Column | float
    ) -> Column:
        p_actual = when(home > away, p_home).when(home < away, p_away).otherwise(p_draw)
        return avg(coalesce(-log(p_actual), lit(float("inf"))))

    metrics_df = forecast_df.filter(is_scored()).agg(
        count("*").alias("games"),
        log_loss(col("p_home"), col("p_draw"), col("p_away")).alias("model"),
        log_loss(priors.p_home, priors.p_draw, priors.p_away).alias("baseline"),
    )
    warehouse.record("result_forecast_log_loss", metrics_df)
    return forecast_df.select("game_id", "p_home", "p_draw", "p_away")


def _fit_and_store_model(
    games: DataFrame, cutoff: datetime.date, warehouse: Warehouse
) -> tuple[GoalsModel, DataFrame]:
    """Fit and save the model, then return the reloaded model and the games to forecast."""
    valid_df = unique_games(games).filter(has_two_clubs() & isnotnull("match_date"))
    materialized_df = materialize(
        valid_df.select("game_id", "match_date", *_HOME_AWAY_COLUMNS)
    )
    is_before_cutoff = col("match_date") < cutoff
    GoalsModel.fit(materialized_df.filter(is_before_cutoff & is_scored()), cutoff).save(
        warehouse
    )
    return GoalsModel.load(warehouse), materialized_df.filter(~is_before_cutoff)
