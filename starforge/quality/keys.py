"""Check for primary key violations, which fail a load, and orphaned foreign keys, which don't."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starforge.operators.constraints import key_violations, find_orphan_keys
from starforge.operators.frames import union_with_label


def check_primary_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null and duplicate values in each table's first column, with their row counts."""
    violations = {
        name: key_violations(df, df.columns[0]) for name, df in tables.items()
    }
    return union_with_label(violations, "table_name")


def find_orphan_references(
    games: DataFrame, clubs: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Return club and competition ids in `games` with no dimension row, with their row counts."""
    orphan_clubs = find_orphan_keys(
        games, ["home_club_id", "away_club_id"], clubs, "club_id"
    )
    orphan_competitions = find_orphan_keys(
        games, ["competition_id"], competitions, "competition_id"
    )
    return orphan_clubs.unionByName(orphan_competitions)
