"""Tests for the physical plan properties that performance at scale depends on."""

import io
from contextlib import redirect_stdout
from pathlib import Path

import pytest

from starforge import scratch
from starforge.concurrency import run_in_parallel
from starforge.matches import unique_games
from starforge.operators import windows
from starforge.plans import queries as plans
from starforge.reports import queries as reports
from starforge.reports import sql
from starforge.schemas import GAME_COLUMNS
from starforge.session import session_settings
from starforge.sources.tables import read_table
from tests.support import odd_tables
from tests.support.compare import assert_matches_sql
from tests.support.games import game

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def test_fact_build_uses_broadcast_joins_and_prunes_note_column(spark, made_up_dir):
    plan = get_query_plan(plans.star_fact_match(spark, made_up_dir))
    assert plan.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in plan and "note" not in plan and "Python" not in plan


def test_dimension_joins_respect_broadcast_threshold(spark, made_up_dir):
    with session_settings(spark, NO_BROADCASTS):
        assert "Broadcast" not in get_query_plan(
            plans.star_fact_match(spark, made_up_dir)
        )


def test_natural_key_fact_needs_no_shuffle(spark, made_up_dir):
    assert "Exchange" not in get_query_plan(
        plans.natural_fact_matches(spark, made_up_dir)
    )


def test_deduplication_aggregates_only_games_with_duplicate_ids(spark, made_up_dir):
    plan = get_query_plan(unique_games(read_table(spark, made_up_dir, "games"))).split(
        "\n\n"
    )[0]
    unique_plan, duplicate_plan = plan.split("\n   +- ")
    assert (
        "LeftAnti" in unique_plan
        and "Aggregate" not in unique_plan
        and " Exchange" not in unique_plan
    )
    assert duplicate_plan.rindex("Aggregate") < duplicate_plan.index("LeftSemi")


def test_biggest_wins_applies_partial_top_k_before_shuffle(spark, made_up_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        reports.biggest_wins(spark, made_up_dir)
    )


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write skewed synthetic data in which a third of the games are club 1 wins on one date."""

    def make_game_row(game_id):
        uniform_game = game(
            game_id,
            2 + game_id % 997,
            1000 + game_id % 991,
            date=f"{2000 + game_id % 25}-01-01",
        )
        return dict(
            zip(
                GAME_COLUMNS,
                uniform_game if game_id % 3 else game(game_id, 1, 2000 + game_id),
            )
        )

    tables = {
        **odd_tables.build(seed=1),
        "games": [make_game_row(i) for i in range(30_000)],
    }
    return odd_tables.write(tmp_path_factory.mktemp("skewed"), tables)


@pytest.mark.parametrize(
    "name", ["standings_by_day", "club_rest_days", "match_club_names_as_of"]
)
def test_aqe_splits_skewed_join_partitions(spark, skewed_dir, name):
    skew_join_conf = {
        **NO_BROADCASTS,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.files.maxPartitionBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with session_settings(spark, skew_join_conf):
        result_df = getattr(reports, name)(spark, skewed_dir)
        result_df.toArrow()
    assert "skew=true" in get_query_plan(result_df)


@pytest.mark.parametrize(
    "name", ["league_table", "club_form", "club_streaks", "market_value_vs_results"]
)
def test_reports_match_sql_when_window_partitions_are_split(
    spark, made_up_dir, monkeypatch, name
):
    monkeypatch.setattr(windows, "SINGLE_TASK_ROWS", 0)
    many_partitions_conf = {
        **NO_BROADCASTS,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "40",
    }
    with session_settings(spark, many_partitions_conf):
        result_df = getattr(reports, name)(spark, made_up_dir)
        assert "_slice" in get_query_plan(result_df)
        assert_matches_sql(result_df, made_up_dir, getattr(sql, name.upper()))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        [scoped_df] = run_in_parallel(
            spark, [lambda: scratch.materialize(spark.range(3))]
        )
        file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert file.is_relative_to(
            scratch.get_checkpoint_dir(spark).removeprefix("file:")
        )
        assert file.exists()
    assert not file.exists() and unscoped_df.count() == 3


def test_release_deletes_only_materialized_scratch_tables(spark, made_up_dir):
    scratch_df = scratch.materialize(spark.range(3))
    source_df = read_table(spark, made_up_dir, "clubs")
    file = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
    scratch.release(scratch_df.select("id"), source_df)
    assert file.exists() and source_df.count() > 0
    scratch.release(scratch_df)
    assert not file.exists()
