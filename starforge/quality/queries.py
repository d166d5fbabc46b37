"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starforge.quality import (
    games,
    keys,
    players,
    profile,
    reconciliation,
    sketches,
    snapshots,
)
from starforge.sinks.targets import open_warehouse
from starforge.sources.tables import read_table, read_tables

SOURCES = ("games", "clubs", "competitions", "players")


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys that would fail a load."""
    return keys.check_primary_keys(read_tables(spark, data_dir, *SOURCES))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find club and competition ids referenced by games but missing from their dimensions."""
    return keys.find_orphan_references(
        **read_tables(spark, data_dir, "games", "clubs", "competitions")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts, ranges and string lengths for every source column."""
    return profile.profile_columns(read_tables(spark, data_dir, *SOURCES))


def game_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games that would distort reports, with each rule they violate."""
    return games.find_rule_violations(read_table(spark, data_dir, "games"))


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games recorded more than once under different ids."""
    return games.find_duplicate_fixtures(read_table(spark, data_dir, "games"))


def similar_player_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of players with the same citizenship and names within edit distance 1."""
    return players.find_similar_player_names(read_table(spark, data_dir, "players"))


def club_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clubs added, removed or changed in each snapshot."""
    return snapshots.diff_club_snapshots(read_table(spark, data_dir, "club_snapshots"))


def model_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare game and goal totals per season between the two warehouse models."""
    return reconciliation.reconcile_models(read_table(spark, data_dir, "games"))


def approx_distinct_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write sketches to `target` and use them to estimate distinct games, clubs and pairings."""
    warehouse = open_warehouse(spark, target)
    season_sketches = sketches.season_sketches(read_table(spark, data_dir, "games"))
    warehouse.replace({"season_sketches": season_sketches})
    return sketches.estimate_distinct_counts(warehouse.read("season_sketches"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which competitions, seasons and clubs account for more than 1% of games."""
    columns = ("competition_id", "season", "home_club_id", "away_club_id")
    return sketches.find_frequent_keys(read_table(spark, data_dir, "games"), columns)


def approx_market_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate club market value quantiles for each snapshot."""
    return sketches.estimate_market_value_quantiles(
        read_table(spark, data_dir, "club_snapshots")
    )
