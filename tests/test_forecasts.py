"""Tests that models beat baselines on holdout data, avoid target leakage and handle edge cases."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from starforge import sql
from starforge.forecasts import market_value, queries, season
from starforge.forecasts.goals import TrainingAverages, GoalsModel
from starforge.forecasts.profiles import FEATURES, club_clusters
from starforge.sources.tables import read_table
from tests.support.compare import (
    assert_matches_sql,
    assert_rows,
    create_local_df,
    rows,
    run_sql,
)
from tests.support.games import game, games

CUTOFF = datetime.date(2024, 7, 1)
GOAL_COLUMNS = ["home_club_goals", "away_club_goals"]
FORECAST_GAMES_SQL = f"""
SELECT game_id FROM {sql.UNIQUE_GAMES}
WHERE home_club_id <> away_club_id AND {sql.DAY} >= DATE '{CUTOFF}'
"""


def get_history_and_forecast(data_dir, forecast_df):
    games_pdf = run_sql(data_dir, f"SELECT * FROM {sql.DATED_GAMES}").to_pandas()
    return games_pdf[games_pdf.match_date < CUTOFF], games_pdf.merge(
        forecast_df.toPandas()
    )


def test_goals_forecast_beats_mean_baseline(spark, warehouse, realistic_dir):
    forecast_df = queries.goals_forecast(spark, realistic_dir, warehouse.root)
    train_pdf, holdout_pdf = get_history_and_forecast(realistic_dir, forecast_df)
    actual = holdout_pdf[GOAL_COLUMNS].to_numpy()
    mse = np.mean((actual - holdout_pdf[forecast_df.columns[1:]].to_numpy()) ** 2)
    baseline_mse = np.mean((actual - train_pdf[GOAL_COLUMNS].mean().to_numpy()) ** 2)
    assert len(holdout_pdf) >= 1000 and mse <= 0.96 * baseline_mse
    assert_rows(
        warehouse.read("goals_forecast_error"), [(len(holdout_pdf), mse, baseline_mse)]
    )


def test_result_forecast_beats_class_prior_baseline(spark, warehouse, realistic_dir):
    def encode_outcomes(games_pdf):
        return (
            1
            - np.sign(games_pdf.home_club_goals - games_pdf.away_club_goals).to_numpy()
        )

    forecast_df = queries.result_forecast(spark, realistic_dir, warehouse.root)
    train_pdf, holdout_pdf = get_history_and_forecast(realistic_dir, forecast_df)
    likelihoods = np.choose(
        encode_outcomes(holdout_pdf),
        holdout_pdf[["p_home", "p_draw", "p_away"]].to_numpy().T,
    )
    priors = np.bincount(encode_outcomes(train_pdf)) / len(train_pdf)
    loss = -np.log(likelihoods).mean()
    baseline_loss = -np.log(priors[encode_outcomes(holdout_pdf)]).mean()
    assert len(holdout_pdf) >= 1000 and loss <= 0.98 * baseline_loss
    assert_rows(
        warehouse.read("result_forecast_log_loss"),
        [(len(holdout_pdf), loss, baseline_loss)],
    )


def test_every_holdout_game_has_valid_probabilities(spark, data_dir):
    forecast_rows = rows(queries.result_forecast(spark, data_dir))
    assert_rows(
        [row[:1] for row in forecast_rows], run_sql(data_dir, FORECAST_GAMES_SQL)
    )
    for _, *probs in forecast_rows:
        assert all(0 < p < 1 for p in probs) and sum(probs) == pytest.approx(
            1, abs=1e-9
        )


def test_holdout_scores_do_not_leak_into_forecast(spark, warehouse, data_dir):
    games_df = read_table(spark, data_dir, "games")
    forecast_rows = rows(season.goals_forecast(games_df, CUTOFF, warehouse))
    assert all(0 < goals < math.inf for row in forecast_rows for goals in row[1:])
    is_holdout = col("date") >= str(CUTOFF)
    swapped_goals = {
        a: when(is_holdout, col(b)).otherwise(col(a))
        for a, b in (GOAL_COLUMNS, GOAL_COLUMNS[::-1])
    }
    assert_rows(
        season.goals_forecast(games_df.withColumns(swapped_goals), CUTOFF, warehouse),
        forecast_rows,
    )


def test_result_probabilities_match_independent_poisson_model(spark):
    strengths_df = create_local_df(
        spark, "club_id bigint, attack double, defence double", [(1, 2.0, 0.5)]
    )
    probs_df = GoalsModel(
        TrainingAverages(1.5, 1.2), strengths_df
    ).result_probabilities(games(spark, game(1)))
    home_pmf, away_pmf = (
        [math.exp(-m) * m**k / math.factorial(k) for k in range(60)] for m in (3.0, 0.6)
    )
    joint_pmf = np.outer(home_pmf, away_pmf)
    expected = (
        np.tril(joint_pmf, -1).sum(),
        np.trace(joint_pmf),
        np.triu(joint_pmf, 1).sum(),
    )
    assert_rows(probs_df.select("p_home", "p_draw", "p_away"), [expected])


def test_market_value_estimates_beat_mean_baseline(spark, warehouse, realistic_dir):
    clubs_pdf = (
        queries.market_value_estimate(spark, realistic_dir, warehouse.root)
        .toPandas()
        .dropna()
    )
    log_actual = np.log(clubs_pdf.known_value)
    log_estimated = np.log(clubs_pdf.estimated_value)
    mse = np.mean((log_actual - log_estimated) ** 2)
    variance = np.var(log_actual)
    assert len(clubs_pdf) >= 200 and mse <= 0.6 * variance
    assert_rows(warehouse.read("market_value_error"), [(len(clubs_pdf), mse, variance)])


def test_every_club_has_market_value_estimate(spark, data_dir):
    estimates_df = queries.market_value_estimate(spark, data_dir)
    value_sql = sql.number("total_market_value")
    expected_sql = f"SELECT club_id, if({value_sql} > 0, {value_sql}, NULL) AS known_value FROM {sql.UNIQUE_CLUBS}"
    assert_matches_sql(estimates_df.drop("estimated_value"), data_dir, expected_sql)
    assert all(0 < estimate < math.inf for _, _, estimate in rows(estimates_df))


def test_club_market_value_does_not_leak_into_own_estimate(
    spark, warehouse, made_up_dir
):
    clubs_df, games_df = (
        read_table(spark, made_up_dir, name) for name in ("clubs", "games")
    )
    before = rows(market_value.market_value_estimate(clubs_df, games_df, warehouse))
    value_col = when(col("club_id") == before[0][0], "1e999").otherwise(
        col("total_market_value")
    )
    modified_df = clubs_df.withColumn("total_market_value", value_col)
    after = rows(market_value.market_value_estimate(modified_df, games_df, warehouse))
    assert (
        after[0][2] == pytest.approx(before[0][2], rel=1e-12)
        and after[1:] != before[1:]
    )
    assert all(0 < estimate < math.inf for _, _, estimate in after)


def test_clustering_has_low_inertia_and_stores_centroids(
    spark, warehouse, realistic_dir
):
    clubs_pdf = queries.club_clusters(spark, realistic_dir, warehouse.root).toPandas()
    features = clubs_pdf[list(FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(clubs_pdf.cluster).transform("mean")
    assert len(clubs_pdf) >= 100 and set(clubs_pdf.cluster) == set(range(5))
    assert np.sum(residuals.to_numpy() ** 2) <= 0.45 * np.sum(scaled.to_numpy() ** 2)
    centroids = [
        (label, len(group), *group.mean())
        for label, group in features.groupby(clubs_pdf.cluster)
    ]
    assert_rows(warehouse.read("club_cluster_centres"), centroids)


def test_every_club_with_at_least_twenty_games_is_profiled(spark, data_dir):
    expected_sql = f"""
    SELECT club_id, avg(gf) AS scored_per_game, avg(ga) AS conceded_per_game,
        avg((gf = ga)::INT) AS draw_share
    FROM {sql.unpivot_clubs_sql(sql.COUNTED_GAMES)} GROUP BY club_id HAVING count(*) >= 20
    """
    assert_matches_sql(
        queries.club_clusters(spark, data_dir).drop("cluster"), data_dir, expected_sql
    )


def test_clubs_with_equal_features_share_a_cluster(spark, warehouse):
    draws_df = games(spark, *(game(game_id, goals=(1, 1)) for game_id in range(20)))
    assert_rows(
        club_clusters(draws_df, warehouse),
        [(1, 1.0, 1.0, 1.0, 0), (2, 1.0, 1.0, 1.0, 0)],
    )
