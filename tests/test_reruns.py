"""Tests for reruns and rejected-row reporting in queries that persist tables to a target."""

import json

import pytest

from starforge.cli import discover_queries
from starforge.plans.sql import IS_DATE_VALID_OR_NULL
from tests.support import odd_tables
from tests.support.compare import assert_rows, rows, run_sql

QUERIES = discover_queries()
UPDATE_STREAMS = [
    name for name in QUERIES if name.startswith("stream_") and "file" not in name
]


@pytest.fixture(scope="module")
def half_updated_dir(tmp_path_factory):
    tables = odd_tables.build(seed=1)
    partial_tables = {**tables, "game_updates": tables["game_updates"][1::2]}
    return odd_tables.write(tmp_path_factory.mktemp("half"), partial_tables)


@pytest.fixture
def twice(spark, made_up_dir, warehouse):
    """Return a helper that runs a query twice on the same target and asserts the rows match."""

    def run_twice(name):
        first_run_rows = rows(QUERIES[name](spark, made_up_dir, warehouse.root))
        assert_rows(QUERIES[name](spark, made_up_dir, warehouse.root), first_run_rows)
        return first_run_rows

    return run_twice


@pytest.mark.parametrize(
    "name",
    [
        "season_partition_refresh",
        "inferred_club_members",
        "dim_clubs_upsert",
        "club_name_history",
        "competition_history",
        "append_rows",
        "stream_file_ingest",
    ],
)
def test_rerun_returns_same_rows(twice, name):
    assert twice(name)


def test_rerun_preserves_new_member_flags(twice):
    assert any(is_new for *_, is_new in twice("stable_dimension_keys"))


@pytest.mark.parametrize("name", UPDATE_STREAMS)
def test_stream_resumed_with_new_data_matches_fresh_run(
    spark, warehouse, half_updated_dir, made_up_dir, name
):
    # Which delivery of an update survives deduplication depends on arrival order.
    ignored_cols = ["delivery_id"] if name == "stream_drop_redeliveries" else []
    QUERIES[name](spark, half_updated_dir, warehouse.root)
    resumed_df = QUERIES[name](spark, made_up_dir, warehouse.root)
    assert_rows(
        resumed_df.drop(*ignored_cols),
        QUERIES[name](spark, made_up_dir).drop(*ignored_cols),
    )


def test_merge_quarantines_exactly_the_dropped_rows(twice, warehouse, made_up_dir):
    twice("fact_upsert")
    is_invalid = f"game_id IS NULL OR NOT {IS_DATE_VALID_OR_NULL}"
    expected_sql_by_table = {
        "quarantined_updates": f"SELECT game_id, date FROM game_updates WHERE {is_invalid}",
        "quarantined_games": f"""SELECT game_id, date FROM (SELECT DISTINCT * FROM games)
                                 QUALIFY count(*) OVER (PARTITION BY game_id) > 1 OR {is_invalid}""",
    }
    for name, sql in expected_sql_by_table.items():
        records = (json.loads(row.record) for row in warehouse.read(name).collect())
        assert_rows(
            [(r["game_id"], r["date"]) for r in records], run_sql(made_up_dir, sql)
        )


def test_every_staged_game_is_either_conformed_or_quarantined(
    twice, warehouse, made_up_dir
):
    conformed_ids = [row[:1] for row in twice("conform_schema")]
    quarantine_df = warehouse.read("quarantined_staged_games")
    rejected_ids = rows(quarantine_df.filter("reason != ''").select("row_id"))
    assert_rows(
        conformed_ids + rejected_ids,
        run_sql(made_up_dir, "SELECT row_id FROM staged_games"),
    )


def test_builders_sharing_a_target_write_separate_reject_tables(
    spark, warehouse, made_up_dir
):
    rejection_rules = {
        "natural_dim_players": ("players", "player_id, name", "length(player_id) > 50"),
        "natural_dim_season": ("games", "game_id, date", "length(season) > 20"),
        "natural_dim_competitions": (
            "games",
            "game_id, date",
            "length(competition_id) > 50",
        ),
    }
    for name in rejection_rules:
        QUERIES[name](spark, made_up_dir, warehouse.root)
    for name, (source, columns, predicate) in rejection_rules.items():
        records = [
            json.loads(row.record)
            for row in warehouse.read(f"refused_{name}").collect()
        ]
        actual = [
            [record[column] for column in columns.split(", ")] for record in records
        ]
        assert actual
        assert_rows(
            actual,
            run_sql(made_up_dir, f"SELECT {columns} FROM {source} WHERE {predicate}"),
        )
