"""Incrementally update league standings as scores arrive and are corrected or annulled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from starforge.concurrency import run_in_parallel
from starforge.functions.dates import season_year
from starforge.matches import has_two_clubs, is_scored, unpivot_home_away, unique_games
from starforge.operators.dedupe import latest_per_key
from starforge.operators.frames import empty_frame, explode_variants
from starforge.operators.joins import filter_by_batch_ids
from starforge.plans.updates import version
from starforge.scratch import materialize_with_metrics, scratch_scope
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.incremental import IncrementalTable
from starforge.storage import Location
from starforge.streaming.feed import BatchLog, Feed, get_checkpoint_path

CLUB_SEASON = ("competition_id", "season", "club_id")
TOTALS = ("played", "points", "goals_for", "goals_against")
BATCHES_PER_COMPACTION = 200

_NAME = "live_standings"
_OPENING_BATCH = -1
_VERSIONS_DDL = (
    "game_id bigint, competition_id string, season string, home_club_id bigint, "
    "away_club_id bigint, home_club_goals int, away_club_goals int, "
    "updated_at timestamp, delivery_id bigint"
)
_STANDINGS_DDL = (
    "competition_id string, season string, club_id bigint, played bigint, points bigint, "
    "goals_for bigint, goals_against bigint, batch_id bigint, season_year int"
)


class LiveLeagueTable:
    """Maintains `live_standings` by applying deltas, without rewriting or re-aggregating games.

    `game_versions` logs every applied game version, sorted by ID so a micro-batch can skip most
    unrelated games. Each batch retracts the versions it supersedes and adds the new ones, updating
    only the affected seasons. A season's standings store the ID of the last batch that changed
    them, which is used to detect replays. Periodic compaction drops superseded versions from the log.
    """

    def __init__(self, warehouse: FolderWarehouse):
        self._warehouse = warehouse
        self._versions = BatchLog(
            warehouse, "game_versions", _VERSIONS_DDL, cluster_by="game_id"
        )
        self._standings = IncrementalTable(
            warehouse, _NAME, _STANDINGS_DDL, "season_year"
        )

    def read(self) -> DataFrame:
        """Return totals per competition, season and club, omitting those with no games played."""
        return (
            self._standings.read()
            .filter(col("played") > 0)
            .select(*CLUB_SEASON, *TOTALS)
        )

    def start(self, feed: Feed, games: DataFrame) -> StreamingQuery:
        """Start the query, bootstrapping from the `games` snapshot if there is no checkpoint."""
        spark = self._warehouse.spark
        if not Location(spark, get_checkpoint_path(self._warehouse, _NAME)).exists():
            self.open(games)
        writer = feed.updates(spark).writeStream.foreachBatch(self.apply)
        return feed.start(writer, self._warehouse, _NAME)

    def open(self, games: DataFrame) -> None:
        """Rebuild the version log and standings from the `games` snapshot."""
        versions_df = empty_frame(games.sparkSession, _VERSIONS_DDL).unionByName(
            unique_games(games), allowMissingColumns=True
        )
        self._versions.start_with(versions_df, _OPENING_BATCH)
        changes_df = self._versions.read().withColumn("sign", lit(1))
        self._standings.replace(
            _totals(_compute_standings_deltas(changes_df, _OPENING_BATCH))
        )

    def apply(self, updates_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Batches arrive in order, and the latest may be replayed."""
        spark = self._warehouse.spark
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            latest_df = latest_per_key(
                self._versions_before(batch_id), "game_id", version()
            )
            self._versions.rewrite(
                latest_df.withColumn("batch_id", lit(_OPENING_BATCH))
            )
        with scratch_scope(spark):
            changes_df, metrics = materialize_with_metrics(
                self._changes(updates_df.dropna(subset="game_id"), batch_id),
                years=collect_set(_partition()),
            )
            writes = [
                lambda: self._versions.add(
                    changes_df.filter(col("sign") > 0), batch_id
                ),
                lambda: self._add_to_standings(changes_df, metrics["years"], batch_id),
            ]
            run_in_parallel(spark, writes)

    def _versions_before(self, batch_id: int) -> DataFrame:
        return self._versions.read_for_change().filter(col("batch_id") < batch_id)

    def _changes(self, updates_df: DataFrame, batch_id: int) -> DataFrame:
        """Return new game versions (`sign` 1) and retractions of superseded ones (`sign` -1)."""
        existing_df = filter_by_batch_ids(
            self._versions_before(batch_id), updates_df, "game_id"
        )
        incoming_df = updates_df.withColumn("batch_id", lit(batch_id)).select(
            *existing_df.columns
        )
        game_struct = struct(*existing_df.columns)
        is_prior_batch = col("batch_id") < batch_id
        version_pairs_df = (
            existing_df.unionByName(incoming_df)
            .groupBy("game_id")
            .agg(
                max_by(game_struct, version()).alias("new"),
                max_by(game_struct, when(is_prior_batch, version())).alias("old"),
            )
        )
        signed_versions = explode_variants(
            {"game": col("new"), "sign": lit(1)}, {"game": col("old"), "sign": lit(-1)}
        )
        changes_df = version_pairs_df.filter(col("new.batch_id") == batch_id).select(
            signed_versions
        )
        return changes_df.filter(isnotnull("game")).select("game.*", "sign")

    def _add_to_standings(
        self, changes_df: DataFrame, years: list[int], batch_id: int
    ) -> None:
        existing_df = self._standings.read_for_change().filter(
            col("season_year").isin(years)
        )
        applied_years_df = existing_df.filter(col("batch_id") >= batch_id).agg(
            collect_set("season_year")
        )
        if pending_years := list(set(years) - set(applied_years_df.first()[0])):
            combined_df = existing_df.unionByName(
                _compute_standings_deltas(changes_df, batch_id)
            )
            totals_df = _totals(
                combined_df.filter(col("season_year").isin(pending_years))
            )
            self._standings.rewrite_partitions(totals_df)


def _partition() -> Column:
    return zeroifnull(season_year(col("season")))


def _compute_standings_deltas(games: DataFrame, batch_id: int) -> DataFrame:
    club_games_df = unpivot_home_away(
        games.filter(has_two_clubs() & is_scored())
    ).withColumn("played", lit(1))
    return club_games_df.select(
        *CLUB_SEASON,
        *((col("sign") * col(name)).alias(name) for name in TOTALS),
        lit(batch_id).cast("bigint").alias("batch_id"),
        _partition().alias("season_year"),
    )


def _totals(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy(*CLUB_SEASON, "season_year").agg(
        *(F.sum(name).alias(name) for name in TOTALS),
        F.max("batch_id").alias("batch_id"),
    )
