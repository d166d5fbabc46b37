"""Entry points that compute club ratings from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starforge.ratings import elo, network, schedule
from starforge.sources.tables import read_table


def club_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of clubs linked by games."""
    return network.find_club_components(read_table(spark, data_dir, "games"))


def club_win_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's PageRank score, where wins against strong clubs count for more."""
    return network.compute_club_pagerank(read_table(spark, data_dir, "games"))


def club_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's Elo rating by year."""
    return elo.compute_club_elo(read_table(spark, data_dir, "games"))


def club_schedule_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each club's rating per season, adjusted for strength of schedule."""
    return schedule.compute_schedule_ratings(read_table(spark, data_dir, "games"))
