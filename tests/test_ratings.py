"""Tests that compare iterative ratings with direct solutions in NumPy and plain Python."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge import sql
from starforge.operators import equations, graphs
from starforge.ratings import queries
from starforge.ratings.schedule import compute_schedule_ratings
from tests.support.compare import assert_rows, create_local_df, rows, run_sql
from tests.support.games import game, games


def get_results_by_period(data_dir, period, source=sql.COUNTED_GAMES):
    """Group (club, opponent, outcome) records by period, for both clubs in every source game.

    The outcome is 1 for a win, 0 for a draw and -1 for a loss.
    """
    statement = f"SELECT {period}, club_id, opponent_id, sign(gf - ga) FROM {sql.unpivot_clubs_sql(source)}"
    by_period = defaultdict(list)
    for key, *result in rows(run_sql(data_dir, statement)):
        by_period[key].append(result)
    return by_period


def compute_exact_page_rank(edges):
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    n_nodes = len(node_index)
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    matrix = np.eye(n_nodes) - 0.85 * weights / weights.sum(axis=0)
    return zip(
        node_index, (np.linalg.solve(matrix, np.full(n_nodes, 0.15)) / n_nodes).tolist()
    )


def compute_exact_schedule_ratings(season, season_results):
    club_index = {
        club: i for i, club in enumerate({club for club, _, _ in season_results})
    }
    matrix = 2 * np.eye(len(club_index))
    rhs = np.full(len(club_index), 3000.0)
    for club, opponent, outcome in season_results:
        matrix[club_index[club], club_index[club]] += 1
        matrix[club_index[club], club_index[opponent]] -= 1
        rhs[club_index[club]] += 500 * outcome
    ratings = np.linalg.solve(matrix, rhs).tolist()
    return [
        (season, club, int(matrix[i, i]) - 2, ratings[i])
        for club, i in club_index.items()
    ]


def test_club_pagerank_matches_exact_solution(spark, data_dir):
    edges = [
        (club, opponent, outcome < 0)
        for club, opponent, outcome in get_results_by_period(data_dir, "0")[0]
    ]
    assert_rows(
        queries.club_win_rank(spark, data_dir), compute_exact_page_rank(edges), rel=1e-3
    )


def test_pagerank_is_unaffected_by_hub_splitting(spark, monkeypatch):
    monkeypatch.setattr(graphs, "LINKS_PER_PART", 4)
    edges = [(0, n, n) for n in range(1, 30)] + [
        (1, 2, 1),
        (2, 1, 1),
        (5, 0, 2),
        (40, 41, 0),
    ]
    scores_df = graphs.page_rank(
        create_local_df(spark, "source bigint, target bigint, weight int", edges)
    )
    assert_rows(scores_df, compute_exact_page_rank(edges), rel=1e-3)
    assert scores_df.agg(F.sum("score")).first()[0] == pytest.approx(1, abs=1e-12)


def test_connected_components_handles_long_chains(spark):
    nodes = random.Random(5).sample(range(-1000, 1000), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    expected = [(node, min(chain), len(chain)) for chain in chains for node in chain]
    assert_rows(
        graphs.connected_components(
            create_local_df(spark, "a bigint, b bigint", edges)
        ),
        expected,
    )


def test_schedule_ratings_match_exact_solution(spark, data_dir):
    seasons = get_results_by_period(data_dir, "season").items()
    expected = [
        row for season in seasons for row in compute_exact_schedule_ratings(*season)
    ]
    ratings_df = queries.club_schedule_ratings(spark, data_dir)
    assert_rows(ratings_df, expected, rel=1e-3)
    assert_rows(
        ratings_df.groupBy("season").avg("rating"),
        [(season, 1500.0) for season, _ in seasons],
    )


def test_schedule_ratings_converge_when_one_pair_plays_most_games(spark, monkeypatch):
    monkeypatch.setattr(equations, "COUPLINGS_PER_PART", 2)
    wins = [(1, 2)] * 20_000 + [(2, 3)] * 9 + [(n, n + 1) for n in range(3, 9)]
    games_df = games(
        spark, *(game(n, home, away) for n, (home, away) in enumerate(wins))
    )
    club_results = [(a, b, 1) for a, b in wins] + [(b, a, -1) for a, b in wins]
    assert_rows(
        compute_schedule_ratings(games_df),
        compute_exact_schedule_ratings("2023", club_results),
        rel=1e-3,
    )


def test_elo_applies_yearly_updates_in_chronological_order(spark, data_dir):
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    by_year = get_results_by_period(data_dir, "year(match_date)", sql.DATED_GAMES)
    for year, year_results in sorted(by_year.items()):
        residuals_by_club = defaultdict(list)
        for club, opponent, outcome in year_results:
            expected_score = 1 / (1 + 10 ** ((ratings[opponent] - ratings[club]) / 400))
            residuals_by_club[club].append((outcome + 1) / 2 - expected_score)
        for club, residuals in residuals_by_club.items():
            ratings[club] += 600 / max(len(residuals), 30) * sum(residuals)
            expected.append((club, year, len(residuals), ratings[club]))
    assert_rows(queries.club_elo(spark, data_dir), expected)
