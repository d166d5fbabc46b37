"""Poisson model (Maher, 1982) for forecasting goals and match results.

A team's expected goals are the home or away mean, multiplied by its attack factor and its
opponent's defence factor. With two parameters per club, the model is stored as a table and fitted
using joins.
"""

import datetime
from dataclasses import astuple, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    datediff,
    exp,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from starforge.matches import unpivot_home_away
from starforge.operators.frames import literal_frame, named
from starforge.operators.joins import join_dimension_attributes
from starforge.scratch import materialize, release
from starforge.sinks.warehouse import Warehouse

# Half-life of the exponential time decay applied to game weights.
HALF_LIFE_DAYS = 2000
# Pseudo-count that shrinks each club towards the average, stabilizing clubs with few games.
PRIOR_GOALS = 5.0
FIT_ITERATIONS = 4
EXPECTED_GOALS_RANGE = (0.05, 8.0)
# Even at the maximum expected goals, scores above this limit have a probability below 1e-9.
MAX_GOALS = 30


@dataclass(frozen=True)
class TrainingAverages:
    """Mean goals and result frequencies of the training set. Defaults apply if it is empty."""

    home_goals: float = 1.0
    away_goals: float = 1.0
    p_home: float = 1 / 3
    p_draw: float = 1 / 3
    p_away: float = 1 / 3


@dataclass(frozen=True)
class GoalsModel:
    """Training averages and club factors for goals scored (`attack`) and conceded (`defence`)."""

    averages: TrainingAverages
    strengths: DataFrame

    @classmethod
    def fit(cls, games: DataFrame, as_of: datetime.date) -> "GoalsModel":
        """Fit the model. `games` must have scores and a `match_date` before `as_of`."""
        averages = _compute_averages(games)
        weight = F.pow(0.5, datediff(lit(as_of), "match_date") / HALF_LIFE_DAYS)

        def baseline_goals(is_home: Column) -> Column:
            return when(is_home, averages.home_goals).otherwise(averages.away_goals)

        matchups = materialize(
            unpivot_home_away(games)
            .groupBy("club_id", "opponent_id")
            .agg(
                F.sum(weight * col("goals_for")).alias("scored"),
                F.sum(weight * col("goals_against")).alias("conceded"),
                F.sum(weight * baseline_goals(col("at_home"))).alias("usually_scored"),
                F.sum(weight * baseline_goals(~col("at_home"))).alias(
                    "usually_conceded"
                ),
            )
        )
        strengths = _update_strengths(
            matchups.withColumns({"attack": lit(1.0), "defence": lit(1.0)})
        )
        for _ in range(FIT_ITERATIONS - 1):
            previous = strengths
            opponents = strengths.withColumnRenamed("club_id", "opponent_id")
            strengths = _update_strengths(
                matchups.join(opponents, "opponent_id", "left")
            )
            release(previous)
        release(matchups)
        return cls(averages, strengths)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "GoalsModel":
        """Load a model written by `save`."""
        averages = TrainingAverages(*warehouse.read("goals_model_averages").first())
        return cls(averages, warehouse.read("goals_model_strengths"))

    def save(self, warehouse: Warehouse) -> None:
        """Store the model as two tables."""
        ddl = ", ".join(f"{field.name} double" for field in fields(TrainingAverages))
        averages = literal_frame(warehouse.spark, [astuple(self.averages)], ddl)
        warehouse.replace(
            {"goals_model_averages": averages, "goals_model_strengths": self.strengths}
        )

    def expected_goals(self, fixtures: DataFrame) -> DataFrame:
        """Add `expected_home_goals` and `expected_away_goals`, treating unseen clubs as average."""
        strengths_by_key = {
            "home_club_id": self.strengths.toDF(
                "home_club_id", "home_attack", "home_defence"
            ),
            "away_club_id": self.strengths.toDF(
                "away_club_id", "away_attack", "away_defence"
            ),
        }

        def predict_goals(mean: float, side: str, opponent: str) -> Column:
            attack = coalesce(f"{side}_attack", lit(1.0))
            defence = coalesce(f"{opponent}_defence", lit(1.0))
            lower_bound, upper_bound = map(lit, EXPECTED_GOALS_RANGE)
            return least(greatest(mean * attack * defence, lower_bound), upper_bound)

        return join_dimension_attributes(fixtures, strengths_by_key).select(
            *fixtures.columns,
            predict_goals(self.averages.home_goals, "home", "away").alias(
                "expected_home_goals"
            ),
            predict_goals(self.averages.away_goals, "away", "home").alias(
                "expected_away_goals"
            ),
        )

    def result_probabilities(self, fixtures: DataFrame) -> DataFrame:
        """Add `p_home`, `p_draw` and `p_away`, which are positive and sum to 1."""
        probs = _result_probabilities(
            col("expected_home_goals"), col("expected_away_goals")
        )
        return self.expected_goals(fixtures).select(
            *fixtures.columns, inline(array(probs))
        )


def _compute_averages(games: DataFrame) -> TrainingAverages:
    home = col("home_club_goals")
    away = col("away_club_goals")
    outcomes = (home, away, home > away, home == away, home < away)
    means = games.agg(*(avg(outcome.cast("double")) for outcome in outcomes)).first()
    return TrainingAverages() if means[0] is None else TrainingAverages(*means)


def _update_strengths(matchups: DataFrame) -> DataFrame:
    """Compute each club's attack and defence as smoothed ratios of actual to expected goals.

    Expected goals are those of an average club against the same opponents.
    """

    def smoothed_ratio(
        actual_col: str, baseline_col: str, opponent_factor_col: str
    ) -> Column:
        expected = F.sum(col(baseline_col) * col(opponent_factor_col))
        return (F.sum(actual_col) + PRIOR_GOALS) / (expected + PRIOR_GOALS)

    return materialize(
        matchups.groupBy("club_id").agg(
            smoothed_ratio("scored", "usually_scored", "defence").alias("attack"),
            smoothed_ratio("conceded", "usually_conceded", "attack").alias("defence"),
        )
    )


def _result_probabilities(home_mean: Column, away_mean: Column) -> Column:
    """Compute result probabilities by summing Poisson terms over the winning or tied goal count."""

    def build_struct(**values: Column) -> Column:
        return struct(*named(values))

    def accumulate(acc: Column, goals: Column) -> Column:
        return build_struct(
            home=acc.home * home_mean / goals,
            away=acc.away * away_mean / goals,
            home_fewer=acc.home_fewer + acc.home,
            away_fewer=acc.away_fewer + acc.away,
            p_home=acc.p_home + acc.home * acc.away_fewer,
            p_draw=acc.p_draw + acc.home * acc.away,
            p_away=acc.p_away + acc.away * acc.home_fewer,
        )

    def normalize(acc: Column) -> Column:
        total = acc.home_fewer * acc.away_fewer
        return build_struct(
            **{name: acc[name] / total for name in ("p_home", "p_draw", "p_away")}
        )

    sums = dict.fromkeys(
        ("home_fewer", "away_fewer", "p_home", "p_draw", "p_away"), lit(0.0)
    )
    initial_state = build_struct(home=exp(-home_mean), away=exp(-away_mean), **sums)
    goal_counts = sequence(lit(1), lit(MAX_GOALS + 1))
    return aggregate(goal_counts, initial_state, accumulate, normalize)
