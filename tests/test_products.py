"""Tests for iterated sparse matrix-vector products and the shuffle volume of ratings using them."""

import random
from contextlib import closing

import numpy as np
import pytest
from pyspark.sql.functions import col

from starforge.operators import equations, graphs, products
from starforge.ratings import queries
from starforge.scratch import materialize
from starforge.session import session_settings
from tests.support.compare import assert_rows, create_local_df
from tests.support.leagues import write_leagues
from tests.support.work import measured
from tests.test_ratings import (
    compute_exact_page_rank,
    compute_exact_schedule_ratings,
    get_results_by_period,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
N_GAMES = 21_000


@pytest.fixture(scope="module")
def leagues_dir(tmp_path_factory):
    return write_leagues(tmp_path_factory.mktemp("leagues"), 50)


def test_products_match_numpy_with_hubs_empty_blocks_and_checkpoints(
    spark, monkeypatch
):
    monkeypatch.setattr(products, "STEPS_PER_SAVE", 2)
    nodes_df = products.assign_node_ids(spark.range(30), ["id"], 3, "node")
    node_ids = dict(nodes_df.collect())
    rng = random.Random(1)
    coords = [rng.choices(range(30), k=2) for _ in range(90)] + [
        (n, 7) for n in range(30)
    ] * 2
    entries, matrix = [], np.zeros((30, 30))
    for target, source in coords:
        entries.append((node_ids[target], node_ids[source], value := rng.random()))
        matrix[target, source] += value
    matrix_df = materialize(
        create_local_df(spark, "target bigint, source bigint, value double", entries)
    )
    initial_df = nodes_df.select("node", col("id").cast("double").alias("product"))
    with closing(
        products.BlockMatrixIteration(initial_df, matrix_df, n_blocks=4, hub_entries=4)
    ) as iteration:
        for _ in range(5):
            iteration.step(lambda vectors: {"operand": vectors["product"]})
        result_df = iteration.table("product")
    expected = (np.linalg.matrix_power(matrix, 5) @ np.arange(30)).tolist()
    assert_rows(result_df, [(node_ids[n], expected[n]) for n in range(30)])


def test_schedule_ratings_shuffle_matchups_once_not_per_iteration(
    spark, leagues_dir, monkeypatch
):
    monkeypatch.setattr(equations, "COUPLINGS_PER_PART", 8_000)
    with session_settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        ratings_df = materialize(queries.club_schedule_ratings(spark, leagues_dir))
    assert metrics.bytes_moved < 80 * N_GAMES
    [season] = get_results_by_period(leagues_dir, "season").items()
    assert_rows(ratings_df, compute_exact_schedule_ratings(*season), rel=1e-3)


def test_club_pagerank_shuffles_edges_once_not_per_iteration(
    spark, leagues_dir, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_PART", 8_000)
    with session_settings(spark, NO_BROADCASTS), measured(spark) as metrics:
        scores_df = materialize(queries.club_win_rank(spark, leagues_dir))
    assert metrics.bytes_moved < 80 * N_GAMES
    edges = [
        (club, opponent, outcome < 0)
        for club, opponent, outcome in get_results_by_period(leagues_dir, "0")[0]
    ]
    assert_rows(scores_df, compute_exact_page_rank(edges), rel=1e-3)
