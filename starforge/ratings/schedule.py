"""Per-season club ratings adjusted for strength of schedule.

Uses Colley's method on a scale centred on 1500, with one equation per club and season:

    (2 + played) * rating - sum of the opponents' ratings = 3000 + 500 * (wins - losses)

All seasons are solved as one system for the rating offsets from 1500, which cancels the 3000 term.
Clubs mostly play within their main competition, so the solver co-locates them by competition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, signum, struct

from starforge.matches import valid_games, pairings
from starforge.operators.equations import solve, index_unknowns
from starforge.operators.frames import explode_variants
from starforge.operators.joins import null_safe_join
from starforge.scratch import materialize, materialize_with_count

MEAN_RATING = 1500.0
WIN_BONUS = 500.0
# Floor for the relative tolerance: ratings closer to 0 use this value's absolute error bound.
SMALLEST_RATING = 1e-3


def compute_schedule_ratings(games: DataFrame, tolerance: float = 1e-3) -> DataFrame:
    """Compute each club's rating per season, with a relative error of at most `tolerance`."""
    a_net_wins = F.sum(signum(col("a_goals") - col("b_goals"))).alias("a_net_wins")
    matchups, n_matchups = materialize_with_count(
        pairings(valid_games(games))
        .groupBy("club_a", "club_b", "season", "competition_id")
        .agg(count("*").alias("games"), a_net_wins)
    )
    locality_keys = ["competition_id", "season", "club_id"]
    equations = index_unknowns(
        _build_equations(matchups), locality_keys, 2 * n_matchups
    )

    def has_converged(max_residual: float, min_offset: float) -> bool:
        """Check the error bound: half of `max_residual`, or the full value after mean-centring."""
        return max_residual <= tolerance * max(
            MEAN_RATING + min_offset - 2 * max_residual, SMALLEST_RATING
        )

    offsets = solve(
        equations,
        materialize(_build_off_diagonal_entries(matchups, equations)),
        has_converged,
    )
    club_offsets = equations.join(offsets, "unknown")
    season_means = materialize(
        club_offsets.groupBy("season").agg(avg("x").alias("drift"))
    )
    rating = (MEAN_RATING + col("x") - col("drift")).alias("rating")
    return null_safe_join(club_offsets, season_means, ["season"]).select(
        "season", "club_id", "played", rating
    )


def _build_equations(matchups: DataFrame) -> DataFrame:
    club_results = explode_variants(
        {"club_id": col("club_a"), "net_wins": col("a_net_wins")},
        {"club_id": col("club_b"), "net_wins": -col("a_net_wins")},
    )
    return (
        matchups.select("season", "competition_id", "games", club_results)
        .groupBy("club_id", "season", "competition_id")
        .agg(F.sum("games").alias("games"), F.sum("net_wins").alias("net_wins"))
        .groupBy("club_id", "season")
        .agg(
            F.sum("games").alias("played"),
            (WIN_BONUS * F.sum("net_wins")).alias("constant"),
            F.max(struct("games", "competition_id"))["competition_id"].alias(
                "competition_id"
            ),
        )
        .withColumn("diagonal", col("played") + 2)
    )


def _build_off_diagonal_entries(matchups: DataFrame, equations: DataFrame) -> DataFrame:
    for side in "ab":
        unknowns = equations.select("club_id", "season", "unknown").toDF(
            f"club_{side}", "season", side
        )
        matchups = null_safe_join(matchups, unknowns, [f"club_{side}", "season"])
    a, b = col("a"), col("b")
    symmetric_entries = explode_variants(
        {"unknown": a, "other": b}, {"unknown": b, "other": a}
    )
    return matchups.select(symmetric_entries, (-col("games")).alias("coefficient"))
