"""Tests that table maintenance jobs are idempotent and leave unaffected data untouched."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from starforge.operators.periods import collect_export_dates
from starforge.operators.triage import triage
from starforge.plans import dimensions, dirty_loads, match_store, queries, sql
from starforge.plans.history import ClubNameHistory, CompetitionHistory
from starforge.plans.match_store import MatchStore
from starforge.plans.refresh import refresh_matches
from starforge.schemas import StarSource
from starforge.sinks.folder import FolderWarehouse, UnfinishedWrite
from starforge.sinks.incremental import IncrementalTable
from starforge.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows, create_local_df, rows
from tests.support.games import game, games, update, updates
from tests.support.stops import get_parquet_mtimes, stopping


@pytest.fixture
def members(spark):
    return {
        "clubs": create_local_df(spark, "club_id bigint, name string", [(1, " A ")]),
        "competitions": create_local_df(
            spark, StarSource.COMPETITIONS.ddl, [("L1", "first", None)]
        ),
    }


def test_star_is_replaced_only_if_all_tables_pass_validation(spark, warehouse, members):
    valid_df = games(spark, game(1), game(2, date=None, home=99))
    validation_df = dirty_loads.refresh_star_if_valid(
        valid_df, **members, warehouse=warehouse
    )
    assert rows(validation_df.select("accepted").distinct()) == [(True,)]
    mtimes = get_parquet_mtimes(warehouse.root)
    assert warehouse.read("fact_match").count() == 2

    invalid_df = games(spark, game(1), game(1), game(None, date="postponed"))
    validation_df = dirty_loads.refresh_star_if_valid(
        invalid_df, **members, warehouse=warehouse
    )
    assert ("fact_match", 3, 1, 2, 1, False) in rows(validation_df)
    assert get_parquet_mtimes(warehouse.root) == mtimes


def test_rerun_does_not_duplicate_quarantined_rows(spark, warehouse, members):
    dirty_df = games(
        spark, game(1), game(1), game(2), game(2, goals=(5, 0)), game(3, date="soon")
    )
    with stopping(FolderWarehouse, "_replace_one", after=True, skip=5):
        dirty_loads.load_star_with_quarantine(dirty_df, **members, warehouse=warehouse)
    counts = dirty_loads.load_star_with_quarantine(
        dirty_df, **members, warehouse=warehouse
    )
    assert (counts["fact_match"], counts["quarantine"]) == (1, 3)
    reasons = ["date: bad_date", "game_id: repeated_key", "game_id: repeated_key"]
    assert_rows(warehouse.read("quarantine").select("reason"), zip(reasons))


def test_refresh_reassigns_surrogate_keys_in_fact_and_dimensions(spark, warehouse):
    triaged = triage(
        games(spark, game(1), game(2, date="2024-06-01")), StarSource.GAMES
    )
    refresh_matches(triaged, warehouse)
    updates_df = updates(
        spark,
        update(1, game(2, season="2014", date="2014-08-01")),
        update(2, game(None)),
    )
    with stopping(FolderWarehouse, "_replace_one", skip=1):
        refresh_matches(triaged, warehouse, updates_df)
    with pytest.raises(UnfinishedWrite):
        warehouse.read("fact_match")
    assert refresh_matches(triaged, warehouse, updates_df)["quarantine"] == 1
    keys_df = warehouse.read("fact_match").select("match_id", "date_id", "season_id")
    assert_rows(keys_df, [(1, 2, 2), (2, 1, 1)])
    assert_rows(
        warehouse.read("dim_time").select("match_date"),
        [("2014-08-01",), ("2024-01-01",)],
    )


@pytest.fixture
def store(spark, warehouse):
    matches = MatchStore(warehouse)
    matches.load(
        games(spark, game(1, season="2021"), game(2, season="20/21"), game(3), game(4))
    )
    return matches


@pytest.fixture
def changes(spark):
    return updates(
        spark, update(1, game(2)), update(2, game(3)), update(3, game(5, season=None))
    )


EXPECTED_MERGED_ROWS = [
    (1, "2021", "unchanged"),
    (2, "2023", "updated"),
    (3, "2023", "unchanged"),
    (4, "2023", "unchanged"),
    (5, None, "inserted"),
]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(
    warehouse, store, changes
):
    unaffected_partition = f"{warehouse.path('matches')}/season_folder=2021"
    mtimes = get_parquet_mtimes(unaffected_partition)
    assert store.merge(changes) == 3
    assert_rows(
        store.read().select("game_id", "season", "action"), EXPECTED_MERGED_ROWS
    )
    assert store.compact().count() == 3
    assert_rows(
        store.read().select("game_id", "season", "action"), EXPECTED_MERGED_ROWS
    )
    assert mtimes and get_parquet_mtimes(unaffected_partition) == mtimes

    mtimes = get_parquet_mtimes(warehouse.root)
    assert store.merge(changes) == store.compact().count() == 0
    assert get_parquet_mtimes(warehouse.root) == mtimes


def test_upsert_compacts_only_above_change_file_limit(
    warehouse, store, changes, monkeypatch
):
    mtimes = get_parquet_mtimes(warehouse.path("matches"))
    with stopping(IncrementalTable, "append", after=True):
        store.upsert(changes)
    store.upsert(changes)
    assert_rows(
        store.read().select("game_id", "season", "action"), EXPECTED_MERGED_ROWS
    )
    assert get_parquet_mtimes(warehouse.path("matches")) == mtimes

    monkeypatch.setattr(match_store, "MAX_CHANGE_FILES", 0)
    store.upsert(changes)
    assert_rows(
        store.read().select("game_id", "season", "action"), EXPECTED_MERGED_ROWS
    )
    assert not get_parquet_mtimes(warehouse.path("match_changes"))


@pytest.mark.parametrize(
    ("step", "after", "skip"),
    [("append", True, 0), ("put", True, 0), ("_write", False, 2)],
)
def test_interrupted_merge_recovers_on_restart(
    warehouse, store, changes, step, after, skip
):
    with stopping(IncrementalTable, step, after, skip):
        store.apply(changes)
    restarted_store = MatchStore(warehouse)
    restarted_store.apply(changes)
    assert_rows(
        restarted_store.read().select("game_id", "season", "action"),
        EXPECTED_MERGED_ROWS,
    )


def test_partition_is_restored_after_crash_during_overwrite(warehouse, store, changes):
    with stopping(IncrementalTable, "put", after=True):
        store.apply(changes)
    # Simulate Spark crashing after deleting the old partition but before renaming the staged one.
    table_dir = Path(warehouse.path("matches").removeprefix("file:"))
    (table_dir / ".spark-staging-1").mkdir()
    (table_dir / "season_folder=2023").rename(
        table_dir / ".spark-staging-1" / "season_folder=2023"
    )
    store.apply(changes)
    assert_rows(
        store.read().select("game_id", "season", "action"), EXPECTED_MERGED_ROWS
    )


def test_merge_ignores_stale_updates_in_later_batch(spark, store):
    store.merge(updates(spark, update(5, game(3, goals=(None, 2)), minute=10)))
    stale_df = updates(
        spark, update(6, game(3), minute=9), update(7, game(3), minute=None)
    )
    assert store.merge(stale_df) == 0
    assert_rows(
        store.read().filter("game_id = 3").select("home_club_goals", "result"),
        [(None, "Draw")],
    )


def test_partition_refresh_counts_null_blank_and_emptied_seasons(spark, tmp_path):
    valid = [
        game(1, season=None, goals=(None, 2)),
        game(2, season=""),
        game(3, season="20/21"),
    ]
    invalid = [game(None), game(4), game(4, goals=(5, 0)), game(5, date="soon")]
    games(spark, *valid, valid[0], *invalid).write.parquet(
        str(tmp_path / "games.parquet")
    )
    feed_df = updates(
        spark, update(1, game(3, goals=(None, None))), update(2, game(None, season=""))
    )
    feed_df.write.parquet(str(tmp_path / "game_updates.parquet"))
    unaffected_seasons = [(None, 1, 1, 2, False), ("", 1, 1, 1, False)]
    assert_rows(
        queries.season_partition_refresh(spark, str(tmp_path)),
        [*unaffected_seasons, ("20/21", 1, 0, 0, True), ("2023", 0, 1, 0, True)],
    )


def test_extending_dimensions_preserves_existing_surrogate_keys(spark, warehouse):
    dimensions.extend_dimensions(games(spark, game(1), game(2, season=None)), warehouse)
    backfill_df = games(
        spark, game(3, season="10", date="2010-01-01"), game(4, season="9")
    )
    assert dimensions.extend_dimensions(backfill_df, warehouse) == {
        "dim_time": 1,
        "dim_season": 2,
    }
    mtimes = get_parquet_mtimes(warehouse.root)
    dimensions.extend_dimensions(backfill_df, warehouse)
    assert get_parquet_mtimes(warehouse.root) == mtimes
    assert_rows(
        warehouse.read("dim_season"), [(1, "2023"), (2, None), (3, "9"), (4, "10")]
    )
    assert (2, "2010-01-01", 2010, 1, 1, "Friday") in rows(warehouse.read("dim_time"))


def test_inferred_club_members_are_inserted_once(spark, warehouse, members):
    dimensions.overwrite_club_members(members["clubs"], warehouse)
    games_df = games(spark, game(1), game(2, home=None))
    assert [dimensions.infer_club_members(games_df, warehouse) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(
        warehouse.read(dimensions.CLUB_MEMBERS), [(1, "A", False), (2, "N/A", True)]
    )


@pytest.mark.parametrize(
    ("kind", "source", "expected"),
    [
        (dimensions.CurrentClubs, "club_snapshots", sql.DIM_CLUBS_UPSERT),
        (ClubNameHistory, "club_snapshots", sql.CLUB_NAME_HISTORY),
        (CompetitionHistory, "competition_snapshots", sql.COMPETITION_HISTORY),
    ],
    ids=["current clubs", "club names", "competitions"],
)
def test_merging_late_and_duplicate_snapshots_matches_full_rebuild(
    spark, warehouse, made_up_dir, kind, source, expected
):
    snapshots_df = read_table(spark, made_up_dir, source)
    dates = collect_export_dates(snapshots_df, "snapshot_date")

    def merge_snapshots(*indices):
        kind(warehouse).merge(
            snapshots_df.filter(col("snapshot_date").isin([dates[i] for i in indices]))
        )

    merge_snapshots(1, 3, 6)
    merge_snapshots(0, 5)
    with stopping(IncrementalTable, "_grouped"):
        merge_snapshots(4)
    for late_index in (4, 2, 5):
        merge_snapshots(late_index)
    assert_matches_sql(kind(warehouse).read(), made_up_dir, expected)


@pytest.mark.parametrize(
    "query", [queries.star_dim_time, queries.star_fact_match, queries.natural_dim_time]
)
def test_invalid_dates_are_reported_and_fail_strict_build(
    spark, warehouse, made_up_dir, query
):
    with pytest.raises(PySparkException, match="bad_date"):
        query(spark, made_up_dir, warehouse.root, strict=True).count()
    rejected_df = warehouse.read(f"refused_{query.__name__}").select(
        "game_id", "raw_value"
    )
    expected = f"SELECT game_id, date AS raw_value FROM games WHERE NOT {sql.IS_DATE_VALID_OR_NULL}"
    assert_matches_sql(rejected_df, made_up_dir, expected)
