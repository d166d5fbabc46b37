"""Elo ratings with calendar years as rating periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    lit,
    signum,
    zeroifnull,
)

from starforge.matches import valid_games, pairings
from starforge.operators.frames import empty_frame, explode_variants, union_all
from starforge.operators.joins import join_dimension_attributes
from starforge.scratch import materialize, materialize_with_metrics, release

INITIAL_RATING = 1500.0
# A lead of this many points makes a club ten times as likely to win as to lose.
RATING_SCALE = 400.0
# The K-factor is this weight divided by games played that year, capped at its value for 30 games.
YEARLY_WEIGHT = 600.0
FULL_YEAR_GAMES = 30

_RATINGS_DDL = "club_id bigint, year int, played bigint, rating double"


def compute_club_elo(games: DataFrame) -> DataFrame:
    """Compute each club's rating after each year it played; ratings carry over inactive years.

    All games in a year use the start-of-year ratings, so results are pre-aggregated once by year
    and club pair. Each year then needs only a join and an aggregation over its own partition.
    """
    actual_score = (signum(col("a_goals") - col("b_goals")) + 1) / 2
    matchups, metrics = materialize_with_metrics(
        pairings(valid_games(games, dated=True))
        .groupBy(F.year("match_date").alias("year"), "club_a", "club_b")
        .agg(count("*").alias("played"), F.sum(actual_score).alias("a_earned")),
        partition_by=["year"],
        years=collect_set("year"),
    )
    ratings = empty_frame(games.sparkSession, _RATINGS_DDL)
    history, yearly_ratings = [ratings], []
    for year in sorted(metrics["years"]):
        ratings = materialize(
            _update_ratings(ratings, matchups.filter(col("year") == year))
        )
        history.append(ratings.filter(col("played") > 0).withColumn("year", lit(year)))
        yearly_ratings.append(ratings)
    result = materialize(union_all(history))
    release(matchups, *yearly_ratings)
    return result


def _update_ratings(ratings: DataFrame, matchups: DataFrame) -> DataFrame:
    """Apply one rating period, returning each known club's rating and games `played` in it."""
    prior_ratings = ratings.select("club_id", "rating")
    rated_matchups = join_dimension_attributes(
        matchups,
        {
            f"club_{side}": prior_ratings.toDF(f"club_{side}", f"{side}_rating")
            for side in "ab"
        },
    )
    initial_rating = lit(INITIAL_RATING)
    played = col("played")
    rating_diff = coalesce("b_rating", initial_rating) - coalesce(
        "a_rating", initial_rating
    )
    score_residual = col("a_earned") - played / (
        1 + F.pow(10, rating_diff / RATING_SCALE)
    )
    outcomes = rated_matchups.select(
        explode_variants(
            {"club_id": col("club_a"), "played": played, "surprise": score_residual},
            {"club_id": col("club_b"), "played": played, "surprise": -score_residual},
        )
    )
    k_factor = YEARLY_WEIGHT / greatest(F.sum(played), lit(FULL_YEAR_GAMES))
    rating = coalesce(F.max("rating"), initial_rating) + k_factor * zeroifnull(
        F.sum("surprise")
    )
    return (
        outcomes.unionByName(prior_ratings, allowMissingColumns=True)
        .groupBy("club_id")
        .agg(zeroifnull(F.sum(played)).alias("played"), rating.alias("rating"))
    )
