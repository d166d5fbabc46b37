"""Incrementally update stored dimensions. All jobs are idempotent."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct

from starforge.concurrency import run_in_parallel
from starforge.matches import club_names
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.keys import find_new_members, assign_surrogate_keys
from starforge.plans.star import parse_match_dates, with_calendar_columns
from starforge.schemas import CLUB_ATTRIBUTES, PLACEHOLDER_NAME, Star, TableSpec
from starforge.scratch import materialize_with_count, scratch_scope
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.incremental import IncrementalTable
from starforge.sinks.warehouse import Warehouse

CLUB_MEMBERS = "dim_club_members"

_CURRENT_CLUBS_DDL = (
    "club_id bigint, name string, total_market_value string, squad_size int, "
    "first_seen date, last_seen date"
)


def extend_dimensions(games_df: DataFrame, warehouse: Warehouse) -> dict[str, int]:
    """Append new dates and seasons to `dim_time` and `dim_season`, creating the tables if needed.

    New surrogate keys continue from the existing maximum, so foreign keys in facts stay valid.
    Returns each dimension's previous maximum key; members with higher keys are new.
    """

    def extend_dimension(spec: TableSpec, source_df: DataFrame, column: str) -> int:
        existing_df = warehouse.read(spec.name)
        max_key = existing_df.agg(F.max(spec.key)).first()[0] or 0
        new_members_df = assign_surrogate_keys(
            find_new_members(source_df, existing_df, column),
            column,
            spec.key,
            after=max_key,
        )
        _append_if_nonempty(
            warehouse,
            spec.name,
            (
                with_calendar_columns(new_members_df)
                if spec is Star.DIM_TIME
                else new_members_df
            ),
        )
        return max_key

    actions = {
        "dim_time": partial(
            extend_dimension, Star.DIM_TIME, parse_match_dates(games_df), "match_date"
        ),
        "dim_season": partial(extend_dimension, Star.DIM_SEASON, games_df, "season"),
    }
    warehouse.ensure([Star.DIM_TIME, Star.DIM_SEASON])
    with scratch_scope(warehouse.spark):
        return dict(zip(actions, run_in_parallel(warehouse.spark, actions.values())))


def overwrite_club_members(clubs_df: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite `dim_club_members` with the clubs that have no conflicting rows."""
    warehouse.replace(
        {CLUB_MEMBERS: club_names(clubs_df).withColumn("is_inferred", lit(False))}
    )


def infer_club_members(games_df: DataFrame, warehouse: Warehouse) -> int:
    """Add clubs found only in games to `dim_club_members` as inferred members; return the count."""
    club_ids_df = games_df.select(
        explode(array("home_club_id", "away_club_id")).alias("club_id")
    )
    unmatched_df = (
        club_ids_df.dropna()
        .distinct()
        .join(warehouse.read(CLUB_MEMBERS), "club_id", "left_anti")
    )
    placeholders = {"club_name": lit(PLACEHOLDER_NAME), "is_inferred": lit(True)}
    with scratch_scope(warehouse.spark):
        return _append_if_nonempty(
            warehouse, CLUB_MEMBERS, unmatched_df.withColumns(placeholders)
        )


class CurrentClubs:
    """The `dim_clubs_current` table: each club's latest attributes and first/last seen dates."""

    def __init__(self, warehouse: FolderWarehouse):
        self._table = IncrementalTable(
            warehouse, "dim_clubs_current", _CURRENT_CLUBS_DDL
        )

    def read(self) -> DataFrame:
        """Return the stored clubs."""
        return self._table.read()

    def merge(self, snapshots_df: DataFrame) -> None:
        """Upsert full snapshots in any order; late-arriving ones never overwrite newer values."""
        updates_df = drop_duplicates_and_conflicts(
            snapshots_df, "club_id", "snapshot_date"
        ).select(
            "club_id",
            *CLUB_ATTRIBUTES,
            col("snapshot_date").alias("first_seen"),
            col("snapshot_date").alias("last_seen"),
        )
        merged_df = (
            self._table.read_for_change()
            .unionByName(updates_df)
            .groupBy("club_id")
            .agg(
                max_by(struct(*CLUB_ATTRIBUTES), "last_seen").alias("latest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self._table.rewrite(merged_df.select("*", "latest.*"))


def _append_if_nonempty(warehouse: Warehouse, table_name: str, df: DataFrame) -> int:
    materialized_df, n_rows = materialize_with_count(df)
    if n_rows:
        warehouse.append(table_name, materialized_df)
    return n_rows
