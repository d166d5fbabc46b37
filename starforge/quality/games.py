"""Detect games that pass the key checks but would distort reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, isnull, when, year

from starforge.functions.dates import season_year, to_day
from starforge.matches import pairings
from starforge.scratch import materialize

FIXTURE_KEYS = ["competition_id", "match_date", "club_a", "club_b"]


def build_violation_conditions() -> dict[str, Column]:
    """Return each rule's violation condition over game columns, `match_date` and `season_year`."""
    home_goals = col("home_club_goals")
    away_goals = col("away_club_goals")
    home = col("home_club_id")
    away = col("away_club_id")
    return {
        "unscored_draw": home_goals.isNull() & away_goals.isNull(),
        "half_score": home_goals.isNull() != away_goals.isNull(),
        "negative_goals": (home_goals < 0) | (away_goals < 0),
        "missing_club": home.isNull() | away.isNull(),
        "same_club": home == away,
        "no_day": isnull("match_date"),
        "odd_season": isnull("season_year"),
        "outside_season": ~(year("match_date") - col("season_year")).between(0, 1),
    }


def find_rule_violations(games: DataFrame) -> DataFrame:
    """Return one row per input row and violated rule."""
    parsed = games.withColumns(
        {"match_date": to_day(col("date")), "season_year": season_year(col("season"))}
    )
    violated_rules = array(
        *(
            when(condition, name)
            for name, condition in build_violation_conditions().items()
        )
    )
    return parsed.select("game_id", explode(violated_rules).alias("rule")).dropna(
        subset="rule"
    )


def find_duplicate_fixtures(games: DataFrame) -> DataFrame:
    """Find distinct game ids that share a competition, match date and pair of clubs.

    Nearly every fixture has one id, so a single aggregation comparing min and max id filters those
    out. Ids are then listed and counted only for the remaining fixtures.
    """
    complete_games = games.dropna(
        subset=["game_id", "competition_id", "home_club_id", "away_club_id"]
    )
    parsed = pairings(complete_games).withColumn("match_date", to_day(col("date")))
    fixtures = parsed.select(*FIXTURE_KEYS, "game_id").dropna(subset="match_date")
    duplicate_fixtures = materialize(
        fixtures.groupBy(FIXTURE_KEYS)
        .agg(
            F.min("game_id").alias("first_game_id"),
            F.max("game_id").alias("last_game_id"),
        )
        .filter(col("first_game_id") < col("last_game_id"))
        .drop("last_game_id")
    )
    game_ids = materialize(fixtures.join(duplicate_fixtures, FIXTURE_KEYS).distinct())
    return game_ids.join(
        materialize(game_ids.groupBy(FIXTURE_KEYS).agg(count("*").alias("n_ids"))),
        FIXTURE_KEYS,
    )
