"""SCD Type 2 dimensions, which track history as versions with validity periods.

Versions alone don't record which snapshots confirmed a value, which is needed to merge a
late-arriving snapshot. Tracked values are therefore also stored, one partition per snapshot. A
merge keeps versions that predate its earliest snapshot and replays snapshots from that date on,
usually just the new one. The result always equals a full rebuild from all snapshots.
"""

import datetime
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from starforge.functions.text import strip_whitespace
from starforge.operators.dedupe import least, drop_duplicates_and_conflicts
from starforge.operators.periods import (
    collect_export_dates,
    get_next_date,
    merge_adjacent_periods,
    build_scd2_versions,
)
from starforge.schemas import StarSource
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.incremental import IncrementalTable


class _Scd2History(ABC):
    name: str
    versions_ddl: str
    exports_ddl: str

    def __init__(self, warehouse: FolderWarehouse):
        self._versions = IncrementalTable(warehouse, self.name, self.versions_ddl)
        self._exports = IncrementalTable(
            warehouse, f"{self.name}_exports", self.exports_ddl, "snapshot_date"
        )

    def read(self) -> DataFrame:
        """Return the stored versions."""
        return self._versions.read()

    def merge(self, snapshots_df: DataFrame) -> None:
        """Merge full snapshots, including late-arriving ones. Idempotent, even if interrupted."""
        start_date = snapshots_df.agg(F.min("snapshot_date")).first()[0]
        if start_date is None:
            return
        prior_versions_df = self._versions.read_for_change().filter(
            col("valid_from") < start_date
        )
        self._exports.put(self._observe(snapshots_df))
        replay_snapshots_df = self._exports.read().filter(
            col("snapshot_date") >= start_date
        )
        versions_df = self._replay(prior_versions_df, replay_snapshots_df, start_date)
        self._versions.rewrite(versions_df.withColumn("is_current", isnull("valid_to")))

    @abstractmethod
    def _observe(self, snapshots_df: DataFrame) -> DataFrame:
        """Return one row of tracked values per member and snapshot."""

    @abstractmethod
    def _replay(
        self,
        prior_versions_df: DataFrame,
        snapshots_df: DataFrame,
        start_date: datetime.date,
    ) -> DataFrame:
        """Rebuild history from versions starting before `start_date` and snapshots from then on."""


class ClubNameHistory(_Scd2History):
    """SCD2 history of trimmed club names. Absence from a snapshot doesn't close a version."""

    name = "club_name_history"
    versions_ddl = (
        "club_id bigint, version int, club_name string, "
        "valid_from date, valid_to date, is_current boolean"
    )
    exports_ddl = "club_id bigint, club_name string, snapshot_date date"

    def _observe(self, snapshots_df: DataFrame) -> DataFrame:
        return extract_club_names(snapshots_df)

    def _replay(
        self,
        prior_versions_df: DataFrame,
        snapshots_df: DataFrame,
        start_date: datetime.date,
    ) -> DataFrame:
        version_starts_df = prior_versions_df.withColumnRenamed(
            "valid_from", "snapshot_date"
        ).select(*snapshots_df.columns)
        return build_club_name_versions(version_starts_df.unionByName(snapshots_df))


class CompetitionHistory(_Scd2History):
    """SCD2 competition history. A version spans consecutive snapshots of equal name and country."""

    name = "competition_history"
    versions_ddl = (
        "competition_id string, valid_from date, valid_to date, "
        "competition_name string, country string, is_current boolean"
    )
    exports_ddl = "competition_id string, competition_name string, country string, snapshot_date date"

    def _observe(self, snapshots_df: DataFrame) -> DataFrame:
        # Keep rows with a null ID, as they may be the only record of a snapshot date.
        deduplicated_df = least(
            snapshots_df, ["competition_id", "snapshot_date"], ["name", "country_name"]
        )
        return deduplicated_df.withColumnsRenamed(StarSource.COMPETITION_RENAMES)

    def _replay(
        self,
        prior_versions_df: DataFrame,
        snapshots_df: DataFrame,
        start_date: datetime.date,
    ) -> DataFrame:
        tracked_columns = ["competition_name", "country"]
        snapshot_date = col("snapshot_date")
        capped_valid_to = F.least("valid_to", lit(start_date))
        closed_versions_df = prior_versions_df.withColumn(
            "valid_to", capped_valid_to
        ).drop("is_current")
        replayed_df = snapshots_df.dropna(subset="competition_id").select(
            "competition_id",
            *tracked_columns,
            snapshot_date.alias("valid_from"),
            get_next_date(
                snapshot_date, collect_export_dates(snapshots_df, "snapshot_date")
            ).alias("valid_to"),
        )
        return merge_adjacent_periods(
            closed_versions_df.unionByName(replayed_df),
            "competition_id",
            tracked_columns,
        )


def extract_club_names(snapshots_df: DataFrame) -> DataFrame:
    """Return each club's trimmed name for every snapshot in which it has no conflicting rows."""
    deduplicated_df = drop_duplicates_and_conflicts(
        snapshots_df, "club_id", "snapshot_date"
    )
    club_name = strip_whitespace(col("name")).alias("club_name")
    return deduplicated_df.select("club_id", club_name, "snapshot_date")


def build_club_name_versions(names_df: DataFrame) -> DataFrame:
    """Build SCD2 versions from rows of `club_id`, `club_name` and `snapshot_date`."""
    effective_dated_df = names_df.withColumnRenamed("snapshot_date", "valid_from")
    return build_scd2_versions(effective_dated_df, "club_id", ["club_name"])
