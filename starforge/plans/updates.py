"""Process the feed of full-row game updates, which may be late, duplicated or out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct, when

from starforge.operators.conform import Conformance
from starforge.operators.dedupe import latest_per_key
from starforge.operators.triage import to_quarantine_records
from starforge.schemas import StarSource

VERSION_COLUMNS = ("updated_at", "delivery_id")


def version() -> Column:
    """Return the sort key for a game's versions: `updated_at`, then `delivery_id`.

    Nulls sort first, so any update supersedes a game from the export, which has neither value.
    """
    return struct(*VERSION_COLUMNS)


def get_latest_valid_updates(updates: DataFrame) -> DataFrame:
    """Return the latest valid update for each game, with its date truncated to the day."""
    valid_df = Conformance(updates, StarSource.GAMES).accepted(*VERSION_COLUMNS)
    return latest_per_key(valid_df.dropna(subset="game_id"), "game_id", version())


def refused_updates(updates: DataFrame) -> DataFrame:
    """Return updates with a null game id or an invalid date as quarantine records."""
    conformance = Conformance(updates, StarSource.GAMES)
    reason = when(isnull("game_id"), "game_id: null_key").otherwise(conformance.reason)
    rejected_df = conformance.rows.select(
        *updates.columns, reason.alias("reason")
    ).dropna(subset="reason")
    return to_quarantine_records(rejected_df, "game_updates")
