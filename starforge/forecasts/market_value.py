"""Estimate market values with a cross-fitted ridge regression on log market value.

Clubs are hashed into folds, and each fold is predicted by a model trained on the others, so a
club's own value never leaks into its estimate. A single aggregation computes the sufficient
statistics for all models.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    get,
    isnull,
    least,
    lit,
    log,
    log1p,
    pmod,
    signum,
    var_pop,
    when,
    zeroifnull,
)

from starforge.matches import valid_games, market_value, unpivot_home_away
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.frames import named
from starforge.scratch import materialize
from starforge.sinks.warehouse import Warehouse

FOLDS = 10
RIDGE = 0.1
# Pseudo-counts that smooth each club's goals scored and conceded per game.
PRIOR_GAMES = 10
PRIOR_GOALS = 14
# Log values are clipped to this magnitude so that `exp` stays finite and positive.
LOG_LIMIT = 700.0


def market_value_estimate(
    clubs: DataFrame, games: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Return each club's known value, if any, and an estimate from its match stats and squad size.

    Records the out-of-fold mean squared error and the label variance, both on the log scale, in
    `market_value_error`.
    """
    features = _build_features()
    club_stats_df = drop_duplicates_and_conflicts(
        clubs, "club_id", known_value=market_value()
    ).join(_aggregate_club_stats(games), "club_id", "left")
    features_df = materialize(
        club_stats_df.select(
            "club_id",
            "known_value",
            _clip_log_value(log("known_value")).alias("label"),
            pmod(F.hash("club_id"), lit(FOLDS)).alias("fold"),
            *named(features),
        )
    )
    weights = _fit_cv_folds(features_df.dropna(subset="label"), list(features))
    terms = (
        get(lit(w.tolist()), "fold") * col(name) for name, w in zip(features, weights.T)
    )
    estimates_df = features_df.withColumn("estimate", _clip_log_value(sum(terms)))
    metrics_df = estimates_df.agg(
        count("label").alias("clubs"),
        avg((col("estimate") - col("label")) ** 2).alias("model"),
        var_pop("label").alias("baseline"),
    )
    warehouse.record("market_value_error", metrics_df)
    return estimates_df.select(
        "club_id", "known_value", exp("estimate").alias("estimated_value")
    )


def _aggregate_club_stats(games: DataFrame) -> DataFrame:
    log_home_attendance = when(col("at_home"), log("attendance"))
    return (
        unpivot_home_away(valid_games(games))
        .groupBy("club_id")
        .agg(
            count("*").alias("played"),
            F.sum("goals_for").alias("scored"),
            F.sum("goals_against").alias("conceded"),
            # Aggregate as decimals so that the mean doesn't depend on row order.
            avg(log_home_attendance.cast("decimal(12,9)"))
            .cast("double")
            .alias("crowd"),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build the features, imputing nulls as 0 with indicators so the model learns their offsets."""
    played = zeroifnull("played")
    log_squad_size = log("squad_size")

    def log_rate(goals_col: str) -> Column:
        return log((zeroifnull(goals_col) + PRIOR_GOALS) / (played + PRIOR_GAMES))

    return {
        "constant": lit(1.0),
        "attack": log_rate("scored"),
        "defence": log_rate("conceded"),
        "activity": log1p(played),
        "no_games": (played == 0).cast("double"),
        "crowd": zeroifnull("crowd"),
        "no_crowd": isnull("crowd").cast("double"),
        "squad": zeroifnull(log_squad_size),
        "no_squad": log_squad_size.isNull().cast("double"),
    }


def _fit_cv_folds(labelled_df: DataFrame, features: list[str]) -> np.ndarray:
    """Return one row of weights per fold by solving the normal equations of the other folds."""
    dim = len(features)
    products = [F.sum(col(a) * col(b)) for a in features for b in (*features, "label")]
    sums = np.zeros((FOLDS, dim, dim + 1))
    for fold, values in labelled_df.groupBy("fold").agg(array(*products)).collect():
        sums[fold] = np.reshape(values, (dim, dim + 1))
    train_sums = np.stack(
        [np.delete(sums, fold, axis=0).sum(axis=0) for fold in range(FOLDS)]
    )
    return np.linalg.solve(
        train_sums[..., :dim] + RIDGE * np.eye(dim), train_sums[..., dim:]
    )[..., 0]


def _clip_log_value(log_value: Column) -> Column:
    return signum(log_value) * least(F.abs(log_value), lit(LOG_LIMIT))
