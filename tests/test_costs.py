"""Tests that job I/O scales with batch size rather than table size or the number of seasons."""

import random

import pytest

from starforge.operators.triage import triage
from starforge.plans import queries, star
from starforge.plans.match_store import MatchStore
from starforge.plans.refresh import refresh_matches, apply_updates
from starforge.quality.players import find_similar_player_names
from starforge.schemas import StarSource
from starforge.streaming.league import LiveLeagueTable
from tests.support.compare import assert_rows, create_local_df
from tests.support.games import game, games, update, updates
from tests.support.work import measured

N_GAMES = 300_000


@pytest.fixture(scope="module")
def many_games(spark, tmp_path_factory):
    """Return an unsorted DataFrame of synthetic games spanning three seasons."""
    path = str(tmp_path_factory.mktemp("many") / "games")
    spark.range(N_GAMES).selectExpr(
        f"id * 7919 % {N_GAMES} AS game_id",
        "'L1' AS competition_id",
        "string(2021 + game_id % 3) AS season",
        "'2024-01-01' AS date",
        "id % 9 AS home_club_id",
        "9 + id % 7 AS away_club_id",
        "1 AS home_club_goals",
        "0 AS away_club_goals",
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def small_batch(spark):
    game_ids = (2, N_GAMES // 2 + 2, N_GAMES - 1, N_GAMES + 5)
    return updates(
        spark, *(update(n, game(game_id)) for n, game_id in enumerate(game_ids))
    )


def test_small_merge_avoids_full_scan_and_rewrites_partition_once(
    spark, warehouse, many_games, small_batch
):
    store = MatchStore(warehouse)
    store.load(many_games)
    with measured(spark) as merge_metrics:
        assert store.merge(small_batch) == 4
    assert merge_metrics.rows_read < N_GAMES / 8 and merge_metrics.rows_written < 20
    with measured(spark) as compaction_metrics:
        store.compact()
    assert compaction_metrics.rows_read < N_GAMES
    assert N_GAMES / 3 < compaction_metrics.rows_written < N_GAMES / 3 + 20
    assert store.read().count() == N_GAMES + 1


def test_small_batch_avoids_full_scan_of_version_log(
    spark, warehouse, many_games, small_batch
):
    table = LiveLeagueTable(warehouse)
    table.open(many_games)
    with measured(spark) as metrics:
        table.apply(small_batch, 0)
    assert metrics.rows_read < N_GAMES / 8


def test_compaction_does_not_run_one_job_per_emptied_partition(spark, warehouse):
    store = MatchStore(warehouse)
    store.load(games(spark, *(game(n, season=f"junk {n}") for n in range(100))))
    store.merge(updates(spark, *(update(n, game(n)) for n in range(100))))
    with measured(spark) as metrics:
        store.compact()
    assert metrics.jobs < 40
    assert_rows(store.read().groupBy("season").count(), [("2023", 100)])


def test_fact_and_dimension_build_scans_source_at_most_twice(spark, many_games):
    with measured(spark) as metrics:
        star.build_match_tables(many_games)["fact_match"].write.format("noop").mode(
            "append"
        ).save()
    assert metrics.rows_read < 2.1 * N_GAMES


def test_triage_scans_at_most_three_times_with_repeated_quarantine_reads(
    spark, many_games
):
    dirty_df = many_games.unionByName(
        games(spark, game(1, goals=(9, 9)), game(-1, date="soon"))
    )
    with measured(spark) as metrics:
        source = triage(dirty_df, StarSource.GAMES)
        assert [source.quarantined.count() for _ in range(2)] == [3, 3]
    assert metrics.rows_read < 3.1 * N_GAMES


def test_refresh_from_updated_games_does_not_recompute_merge(
    spark, warehouse, many_games, small_batch
):
    updated_games = apply_updates(triage(many_games, StarSource.GAMES), small_batch)
    with measured(spark) as metrics:
        assert refresh_matches(updated_games, warehouse)["fact_match"] == N_GAMES + 1
    assert metrics.rows_read < 2.1 * N_GAMES


def test_season_refresh_avoids_copying_games_and_recounts_only_rewritten_partitions(
    spark, tmp_path, many_games, small_batch
):
    many_games.write.parquet(str(tmp_path / "games.parquet"))
    small_batch.write.parquet(str(tmp_path / "game_updates.parquet"))
    with measured(spark) as refresh_metrics:
        seasons_df = queries.season_partition_refresh(spark, str(tmp_path))
    n = N_GAMES // 3
    assert refresh_metrics.rows_written < N_GAMES + n + 100
    unchanged_seasons = [(season, n, n, n, False) for season in ("2021", "2022")]
    with measured(spark) as recount_metrics:
        assert_rows(seasons_df, [*unchanged_seasons, ("2023", n, n + 1, n + 1, True)])
    assert recount_metrics.rows_read < n + 100


def test_edit_distances_are_exact_for_very_long_names(spark):
    random_name = "".join(random.Random(0).choices("abé😀", k=30_000))
    names = [
        "a" * 30_000,
        "a" * 29_999,
        "a" * 29_997,
        random_name,
        random_name[:9] + "x" + random_name[10:],
    ]
    names += [random_name[:20_000] + random_name[20_001:], random_name.upper()]
    schema = "player_id string, name string, country_of_citizenship string"
    players_df = create_local_df(
        spark, schema, [(str(n), name, "Northland") for n, name in enumerate(names)]
    )
    expected_pairs = [
        ("3", "6", 0),
        *((a, b, 1) for a, b in ("01", "34", "35", "46", "56")),
    ]
    assert_rows(find_similar_player_names(players_df), expected_pairs)
