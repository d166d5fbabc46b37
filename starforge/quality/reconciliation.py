"""Reconcile the two warehouse models, which accept different games from the same source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from starforge.functions.results import total_goals
from starforge.matches import unique_games
from starforge.operators.conform import Conformance
from starforge.plans import natural, star
from starforge.schemas import NaturalSource, StarSource
from starforge.scratch import materialize


def reconcile_models(games: DataFrame) -> DataFrame:
    """Build both fact tables from the games that each would load, and `reconcile` them."""
    loadable_games = materialize(
        Conformance(unique_games(games), StarSource.GAMES).accepted()
    )
    star_tables = star.build_match_tables(loadable_games)
    natural_fact = natural.fact_matches(
        loadable_games.dropna(subset=NaturalSource.DIMENSION_KEYS)
    )
    return reconcile(star_tables["fact_match"], star_tables["dim_season"], natural_fact)


def reconcile(
    fact_match: DataFrame, dim_season: DataFrame, fact_matches: DataFrame
) -> DataFrame:
    """Compare game and goal totals per season in the surrogate-key and natural-key fact tables."""
    star_goals = total_goals(col("home_goals"), col("away_goals"))
    natural_goals = total_goals(col("home_club_goals"), col("away_club_goals"))
    star_totals = fact_match.groupBy("season_id").agg(
        count("*").alias("star_matches"), F.sum(star_goals).alias("star_goals")
    )
    natural_totals = fact_matches.groupBy("season").agg(
        count("*").alias("natural_matches"), F.sum(natural_goals).alias("natural_goals")
    )
    metric_columns = ("star_matches", "natural_matches", "star_goals", "natural_goals")
    same_match_count = col("star_matches") == col("natural_matches")
    return (
        star_totals.join(dim_season, "season_id")
        .unionByName(natural_totals, allowMissingColumns=True)
        .groupBy("season")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in metric_columns))
        .withColumn(
            "agrees", same_match_count & (col("star_goals") == col("natural_goals"))
        )
    )
