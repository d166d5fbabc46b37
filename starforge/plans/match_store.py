"""Match fact table with result labels, partitioned by season and updated incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    sha2,
    struct,
    when,
)

from starforge.concurrency import run_in_parallel
from starforge.functions.dates import season_year
from starforge.operators.dedupe import latest_per_key
from starforge.operators.joins import filter_by_batch_ids
from starforge.operators.triage import triage
from starforge.plans.natural import with_result
from starforge.plans.updates import get_latest_valid_updates, refused_updates, version
from starforge.schemas import GAME_COLUMNS, StarSource
from starforge.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    scratch_scope,
)
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.incremental import IncrementalTable

# Compact when the change log exceeds the file limit, or both the byte threshold and the given
# fraction of the base table's size. This keeps the rewrite cost proportional to the rows merged.
MAX_CHANGE_FILES = 2_000
MIN_CHANGE_BYTES = 64 << 20
MAX_CHANGE_SHARE = 0.25

_DDL = (
    f"{StarSource.GAMES.ddl}, result string, action string, "
    "delivery_id bigint, updated_at timestamp, season_folder string"
)


class MatchStore:
    """Merge-on-read store with one row per game.

    The base table `matches` is partitioned by season and overlaid with the change log
    `match_changes`. A merge looks up the games in its batch and appends their new versions to the
    change log, so its cost scales with the batch size. `compact` applies the change log to the
    affected partitions.

    Besides the game columns and `result`, each row has the `delivery_id` and `updated_at` of its
    source update, and an `action`: `inserted` or `updated` by the last merge that modified it, or
    `unchanged` since the load. A partition with no games left keeps a single placeholder row of
    nulls, which `read` filters out.
    """

    def __init__(self, warehouse: FolderWarehouse):
        self._warehouse = warehouse
        self._seasons = IncrementalTable(
            warehouse, "matches", _DDL, "season_folder", "game_id"
        )
        self._changes = IncrementalTable(
            warehouse,
            "match_changes",
            f"{_DDL}, old_folder string",
            cluster_by="game_id",
        )

    def read(self) -> DataFrame:
        """Return the current version of each stored game."""
        return _apply_upserts(
            self._seasons.read(), _get_latest_versions(self._changes.read())
        )

    def read_folders(self, partitions: DataFrame) -> DataFrame:
        """Return the games in the given `season_folder` partitions, pruning all others."""
        return _filter_to_partitions(self.read(), partitions)

    def load(self, games: DataFrame) -> None:
        """Overwrite the store from a full export. Invalid games go to `quarantined_games`."""
        spark = self._warehouse.spark
        with scratch_scope(spark):
            triaged = triage(games, StarSource.GAMES, store_accepted=False)
            rows = _to_storage_schema(triaged.accepted).withColumns(
                {
                    "action": lit("unchanged"),
                    "delivery_id": lit(None).cast("bigint"),
                    "updated_at": lit(None).cast("timestamp"),
                }
            )
            writes = [
                lambda: self._seasons.replace(rows),
                self._changes.clear,
                lambda: self._warehouse.report(
                    "quarantined_games", triaged.quarantined
                ),
            ]
            run_in_parallel(spark, writes)

    def upsert(self, updates: DataFrame) -> None:
        """Merge a batch and write its rejected updates to `quarantined_updates`.

        Compaction runs only when a threshold is exceeded, however many seasons the batch affects.
        """
        self._merge_and_report(updates)
        if self.needs_compaction():
            self.compact()

    def apply(self, updates: DataFrame) -> DataFrame:
        """Like `upsert`, but compact immediately, for consumers that read partitions directly."""
        self._merge_and_report(updates)
        return self.compact()

    def merge(self, updates: DataFrame) -> int:
        """Upsert each game's latest valid update, unless the stored row is at least as recent.

        Returns the number of updates applied. Idempotent, including after an interrupted run.
        """
        with scratch_scope(self._warehouse.spark):
            incoming = materialize(get_latest_valid_updates(updates))
            changes = self._changes.read_for_change().drop("old_folder")
            stored = self._seasons.read_for_change().unionByName(changes)
            existing = _get_latest_versions(
                filter_by_batch_ids(stored, incoming, "game_id")
            )
            upserts, count = materialize_with_count(
                _filter_newer_records(existing, incoming)
            )
            if count:
                self._changes.append(upserts)
            return count

    def needs_compaction(self) -> bool:
        """Return whether the change log exceeds the compaction thresholds."""
        n_files, n_bytes = self._changes.size()
        return n_files > MAX_CHANGE_FILES or (
            n_bytes > MIN_CHANGE_BYTES
            and n_bytes > MAX_CHANGE_SHARE * self._seasons.size()[1]
        )

    def compact(self) -> DataFrame:
        """Rewrite the partitions affected by the change log and return their `season_folder`.

        The change log is cleared last, so it still overlays the base table after an interrupted
        rewrite, and compacting again completes the work.
        """
        changes = self._changes.read_for_change()
        base = self._seasons.read_for_change()
        latest = materialize(_get_latest_versions(changes))
        affected, metrics = materialize_with_metrics(
            _find_affected_partitions(changes, latest),
            some=F.count("*"),
            losing=count_if(~col("gains")),
        )
        if metrics["some"]:
            rows = _apply_upserts(_filter_to_partitions(base, affected), latest)
            with scratch_scope(self._warehouse.spark):
                if metrics["losing"]:
                    # A placeholder row of nulls clears an emptied partition in the same write job.
                    emptied = _find_emptied_partitions(
                        base, latest, affected.filter(~col("gains"))
                    )
                    rows = rows.unionByName(emptied, allowMissingColumns=True)
                self._seasons.rewrite_partitions(rows)
            self._changes.clear()
        release(latest)
        return affected.select("season_folder")

    def _merge_and_report(self, updates: DataFrame) -> None:
        tasks = [
            lambda: self.merge(updates),
            lambda: self._warehouse.report(
                "quarantined_updates", refused_updates(updates)
            ),
        ]
        run_in_parallel(self._warehouse.spark, tasks)


def season_folder(season: Column) -> Column:
    """Return a season's partition value: its year, or a hash of text that may not be path-safe."""
    return (
        when(season_year(season).isNotNull(), season)
        .when(season.isNull(), "none")
        .otherwise(sha2(season, 256))
    )


def _to_storage_schema(games: DataFrame) -> DataFrame:
    return with_result(games).withColumn("season_folder", season_folder(col("season")))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions.drop("old_folder"), "game_id", version())


def _apply_upserts(base: DataFrame, upserts: DataFrame) -> DataFrame:
    games = base.filter(isnotnull("game_id"))
    return games.join(upserts.select("game_id"), "game_id", "left_anti").unionByName(
        upserts
    )


def _filter_to_partitions(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """Return the rows in the given partitions.

    The always-true filter is needed: dynamic partition pruning only applies when the other side
    of the join has a filter.
    """
    return df.join(
        partitions.filter(col("season_folder") > ""), "season_folder", "left_semi"
    )


def _find_affected_partitions(changes: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the old and new partitions of all changes; `gains` flags those present in `latest`."""
    partition_col = explode(array_compact(array("season_folder", "old_folder")))
    affected = changes.select(
        partition_col.alias("season_folder"), lit(False).alias("gains")
    )
    targets = latest.select("season_folder", lit(True))
    return (
        affected.union(targets)
        .groupBy("season_folder")
        .agg(F.max("gains").alias("gains"))
    )


def _find_emptied_partitions(
    base: DataFrame, latest: DataFrame, losing: DataFrame
) -> DataFrame:
    non_empty = (
        _apply_upserts(_filter_to_partitions(base, losing), latest)
        .select("season_folder")
        .distinct()
    )
    return materialize(
        losing.join(non_empty, "season_folder", "left_anti").select("season_folder")
    )


def _filter_newer_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are new or newer than `existing`, with `action` and `old_folder`."""
    values = struct(*GAME_COLUMNS)
    old = col("old")
    state = struct(
        version().alias("version"), values.alias("values"), "action", "season_folder"
    )
    joined = incoming.join(
        existing.select("game_id", state.alias("old")), "game_id", "left"
    )
    action = when(old.isNull(), "inserted").when(values != old["values"], "updated")
    upserts = _to_storage_schema(
        joined.filter(old.isNull() | (version() > old["version"]))
    )
    metadata_cols = {
        "action": action.otherwise(old["action"]),
        "old_folder": old["season_folder"],
    }
    return upserts.withColumns(metadata_cols).drop("old")
