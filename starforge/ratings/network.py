"""Graph analysis with clubs as nodes and games as edges."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starforge.matches import valid_games, pairings
from starforge.operators.graphs import connected_components, page_rank


def find_club_components(games: DataFrame) -> DataFrame:
    """Find the club graph's connected components. Ratings are not comparable across components."""
    edges = pairings(valid_games(games)).select("club_a", "club_b").toDF("a", "b")
    return connected_components(edges).withColumnRenamed("node", "club_id")


def compute_club_pagerank(games: DataFrame) -> DataFrame:
    """Compute PageRank over loser-to-winner edges, so wins against strong clubs count for more."""
    home = col("home_club_id")
    away = col("away_club_id")
    home_won = col("home_club_goals") > col("away_club_goals")
    has_winner = col("home_club_goals") != col("away_club_goals")
    edges = valid_games(games).select(
        when(home_won, away).otherwise(home).alias("source"),
        when(home_won, home).otherwise(away).alias("target"),
        has_winner.cast("int").alias("weight"),
        "competition_id",
    )
    return page_rank(edges, group="competition_id").withColumnRenamed("node", "club_id")
