"""Full refresh of the match fact table and the two surrogate-key dimensions derived from it."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from starforge.operators.triage import Triage
from starforge.plans.star import build_match_tables
from starforge.plans.updates import get_latest_valid_updates, refused_updates
from starforge.schemas import GAME_COLUMNS, Star
from starforge.scratch import materialize, release, scratch_scope
from starforge.sinks.load import load_with_quarantine
from starforge.sinks.warehouse import Warehouse

MATCH_TABLES = (Star.FACT_MATCH, Star.DIM_TIME, Star.DIM_SEASON)


class UpdatedGames(NamedTuple):
    """The latest versions of the `accepted` games, and the `quarantined` games and updates."""

    accepted: DataFrame
    quarantined: DataFrame


def apply_updates(games: Triage | UpdatedGames, updates: DataFrame) -> UpdatedGames:
    """Upsert each game's latest valid update and materialize the result in scratch space."""
    upserts = materialize(get_latest_valid_updates(updates).select(*GAME_COLUMNS))
    unchanged = games.accepted.join(upserts, "game_id", "left_anti")
    current = materialize(unchanged.unionByName(upserts))
    release(upserts)
    quarantined = materialize(games.quarantined.unionByName(refused_updates(updates)))
    return UpdatedGames(current, quarantined)


def refresh_matches(
    games: Triage | UpdatedGames, warehouse: Warehouse, updates: DataFrame | None = None
) -> dict[str, int]:
    """Rebuild the three match tables from triaged games, after upserting any updates.

    A new, earlier date or season shifts all later surrogate keys, so the fact and dimensions are
    overwritten together. They depend only on the sources, so rerunning after an interruption gives
    the same tables. Jobs that may retry can pass the result of `apply_updates` to merge only once.
    Rejected games and updates go to the `quarantine` table. Returns the row counts.
    """
    with scratch_scope(warehouse.spark):
        current = games if updates is None else apply_updates(games, updates)
        tables = build_match_tables(current.accepted)
        return load_with_quarantine(
            warehouse, tables, MATCH_TABLES, current.quarantined
        )
