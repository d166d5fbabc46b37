"""Tests that streaming jobs resume after a stop and replay batches without loss or duplicates."""

from pathlib import Path

import pytest

from starforge import cli
from starforge.plans import star
from starforge.plans.match_store import MatchStore
from starforge.sinks.incremental import IncrementalTable
from starforge.sql import GAME_COLUMNS
from starforge.streaming import league, queries
from starforge.streaming import updates as jobs
from starforge.streaming.feed import BatchLog, Feed
from starforge.streaming.ingest import FileIngest
from starforge.streaming.league import LiveLeagueTable
from starforge.streaming.monitor import FeedMonitor
from tests.support.compare import assert_rows, rows, run_sql
from tests.support.games import game, games, update, updates
from tests.support.stops import stopping

HEADER = GAME_COLUMNS.replace(" ", "") + "\n"
MINUTES_PER_YEAR = 365 * 24 * 60


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return Feed(str(tmp_path / "feed"), files_per_batch=1)


@pytest.fixture
def deliver(spark, feed):
    """Return a helper that appends updates to the feed as a single Parquet file."""
    return (
        lambda *values: updates(spark, *values)
        .coalesce(1)
        .write.parquet(feed.folder, "append")
    )


def test_deduplication_emits_one_delivery_per_update(spark, data_dir):
    emitted = rows(queries.stream_drop_redeliveries(spark, data_dir))
    columns = f"{GAME_COLUMNS}, updated_at"
    deliveries = set(
        rows(run_sql(data_dir, f"SELECT {columns}, delivery_id FROM game_updates"))
    )
    assert_rows([row[:-1] for row in emitted], {row[:-1] for row in deliveries})
    assert set(emitted) <= deliveries


def test_redelivery_a_year_later_is_deduplicated_after_restart(
    warehouse, feed, deliver
):
    deliver(
        update(1, game(None), minute=None), update(2, game(1), minute=MINUTES_PER_YEAR)
    )
    jobs.drop_redeliveries(feed, warehouse).awaitTermination()
    deliver(
        update(3, game(None), minute=None, delay=MINUTES_PER_YEAR),
        update(4, game(1), minute=0, delay=MINUTES_PER_YEAR),
    )
    assert cli.main(["follow", "drop-redeliveries", feed.folder, warehouse.root]) == 0
    assert_rows(
        warehouse.read(jobs.DISTINCT_UPDATES).select("delivery_id"), [(1,), (2,), (4,)]
    )
    assert any(
        Path(warehouse.root.removeprefix("file:")).rglob("*.changelog")
    ), "state is on disk"


def test_key_lookup_resumes_from_checkpoint(spark, warehouse, feed, deliver):
    warehouse.replace(
        star.build_match_tables(games(spark, game(1), game(2, date=None)))
    )
    deliver(update(1, game(7, date=None)))
    jobs.look_up_keys(feed, warehouse).awaitTermination()
    deliver(update(2, game(8, date="soon")), update(3, game(9, season=None)))
    jobs.look_up_keys(feed, warehouse).awaitTermination()
    expected = [(1, 7, 2, 1, False), (2, 8, None, 1, True), (3, 9, 1, None, True)]
    assert_rows(warehouse.read(jobs.KEYED_UPDATES), expected)


def test_batch_replay_is_idempotent_for_matches_and_quarantine(
    warehouse, feed, deliver
):
    deliver(update(1, game(1, goals=(0, 2)), minute=5), update(2, game(2, date="soon")))
    with stopping(MatchStore, "merge", after=True, error=RuntimeError):
        jobs.upsert_matches(feed, warehouse).awaitTermination()
    deliver(update(3, game(1), minute=4), update(4, game(3)))
    jobs.upsert_matches(feed, warehouse).awaitTermination()
    matches_df = MatchStore(warehouse).read().select("game_id", "result", "delivery_id")
    assert_rows(matches_df, [(1, "Away Win", 1), (3, "Home Win", 4)])
    assert_rows(
        warehouse.read(jobs.REFUSED_UPDATES).select("reason"), [("date: bad_date",)]
    )


def test_window_counts_stay_exact_across_a_replay(warehouse, feed, deliver):
    deliver(
        update(1, game(1), delay=10),
        update(2, game(None), minute=9),
        update(3, game(1), minute=MINUTES_PER_YEAR),
    )
    with stopping(FeedMonitor, "store", after=True, error=RuntimeError):
        FeedMonitor(warehouse).start(feed).awaitTermination()
    deliver(
        update(4, game(1), delay=2 * MINUTES_PER_YEAR),
        update(5, game(2)),
        update(6, game(2), minute=10),
    )
    FeedMonitor(warehouse).start(feed).awaitTermination()
    counts = [row[1:4] for row in rows(FeedMonitor(warehouse).read())]
    assert counts == [(4, 2, 1), (1, 1, 0), (1, 1, 0)]


@pytest.mark.parametrize(
    ("owner", "step", "after"),
    [
        (LiveLeagueTable, "apply", True),
        (BatchLog, "add", False),
        (IncrementalTable, "rewrite_partitions", False),
    ],
)
def test_corrected_game_is_counted_once_regardless_of_failure_point(
    spark, warehouse, feed, deliver, monkeypatch, owner, step, after
):
    monkeypatch.setattr(league, "BATCHES_PER_COMPACTION", 2 if after else 200)
    games_df = games(spark, game(1), game(2, home=3, season="2022"))
    deliver(
        update(1, game(2, goals=(2, 2)), minute=5), update(2, game(3, goals=(4, 0)))
    )
    with stopping(owner, step, after, error=RuntimeError):
        LiveLeagueTable(warehouse).start(feed, games_df).awaitTermination()
    deliver(
        update(3, game(2), minute=4), update(4, game(3, goals=(None, None)), minute=1)
    )
    LiveLeagueTable(warehouse).start(feed, games_df).awaitTermination()
    expected = [("L1", "2023", 1, 2, 4, 3, 2), ("L1", "2023", 2, 2, 1, 2, 3)]
    assert_rows(LiveLeagueTable(warehouse).read(), expected)


def test_job_with_trigger_interval_keeps_processing_new_files(warehouse, feed, deliver):
    query = jobs.drop_redeliveries(
        Feed(feed.folder, interval="200 milliseconds"), warehouse
    )
    try:
        for n_delivered in (1, 2):
            deliver(update(n_delivered, game(n_delivered)))
            query.processAllAvailable()
            assert warehouse.read(jobs.DISTINCT_UPDATES).count() == n_delivered
    finally:
        query.stop()


def test_several_jobs_share_one_feed_and_warehouse(spark, warehouse, feed, deliver):
    warehouse.replace({"games": games(spark, game(1))})
    deliver(update(1, game(1, goals=(0, 3))))
    for job in ("monitor", "upsert-matches", "league-table"):
        arguments = [
            job,
            feed.folder,
            warehouse.root,
            "--games",
            warehouse.path("games"),
        ]
        assert cli.main(["follow", *arguments]) == 0
    assert FeedMonitor(warehouse).read().first().n_deliveries == 1
    assert MatchStore(warehouse).read().first().result == "Away Win"
    assert_rows(
        LiveLeagueTable(warehouse).read().select("club_id", "points"), [(1, 0), (2, 3)]
    )


def test_files_are_ingested_and_rejects_quarantined_exactly_once(
    warehouse, feed, tmp_path
):
    folder = tmp_path / "feed"
    text = HEADER + "7.0,L1,2023,2024-01-01,1,2,2.0,1\n8,L1,2023,soon\n"
    (folder / "first.csv").write_text(text)
    (folder / "empty.csv").write_text("")
    with stopping(FileIngest, "add", after=True, skip=1, error=RuntimeError):
        FileIngest(warehouse).start(feed).awaitTermination()
    (folder / "same again.csv").write_text(text)
    (folder / "_hidden.csv").write_text(text)
    (folder / "latin.csv").write_bytes(text.encode() + b"\xe9")
    (folder / "narrow.csv").write_text(text.replace("date", "Date"))
    ingest = FileIngest(warehouse)
    ingest.start(feed).awaitTermination()
    expected = [(path, "7.0", "Home Win") for path in ("first.csv", "same again.csv")]
    assert_rows(ingest.read().select("file_path", "game_id", "result"), expected)
    assert rows(ingest.quarantine.read().select("file_path", "reason")) == [
        ("_hidden.csv", "hidden: a name starts with a dot or underscore"),
        ("empty.csv", "missing columns: " + ",".join(ingest.read().columns[1:-1])),
        ("first.csv", "date: bad_date"),
        ("latin.csv", "bad encoding: not UTF-8"),
        ("narrow.csv", "missing columns: date"),
        ("same again.csv", "date: bad_date"),
    ]
