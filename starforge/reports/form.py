"""Club performance over time. Games are ordered by date, then id, across all competitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    first,
    get,
    isnotnull,
    lag,
    lit,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from starforge.functions.dates import season_year
from starforge.functions.results import league_points
from starforge.matches import (
    valid_games,
    has_two_clubs,
    unpivot_home_away,
    unique_games,
)
from starforge.operators.frames import explode_variants
from starforge.operators.windows import with_preceding_values, with_running_totals
from starforge.scratch import materialize
from starforge.sizing import bounded_partition_size

GAME_ORDER = ("match_date", "game_id")
FORM_GAMES = 5
CONGESTION_DAYS = 14


def club_form(games: DataFrame) -> DataFrame:
    """Return each club's last five results before each game, oldest first, with their totals."""
    results = unpivot_home_away(valid_games(games, dated=True)).select(
        "club_id", *GAME_ORDER, "margin"
    )
    recent = with_preceding_values(
        results, ["club_id"], GAME_ORDER, "margin", FORM_GAMES, "margins"
    )
    margins = [get("margins", index) for index in range(FORM_GAMES)]
    result_codes = (
        when(m > 0, "W").when(m == 0, "D").when(m < 0, "L") for m in margins
    )
    return recent.select(
        "game_id",
        "club_id",
        concat_ws("", *result_codes).alias("form"),
        sum(map(league_points, margins)).cast("bigint").alias("form_points"),
        sum(map(zeroifnull, margins)).alias("form_goal_difference"),
    )


def club_streaks(games: DataFrame) -> DataFrame:
    """Return each club's longest winning, unbeaten and losing streaks.

    Also returns the start date of the longest winning streak. Uses gaps and islands: games in the
    same streak share the same running count of streak-breaking games.
    """
    margin = col("margin")
    conditions = {"winning": margin > 0, "unbeaten": margin >= 0, "losing": margin < 0}
    results = unpivot_home_away(valid_games(games, dated=True)).select(
        "club_id", *GAME_ORDER, "margin"
    )
    break_flags = {
        kind: (~condition).cast("int") for kind, condition in conditions.items()
    }
    streak_keys = explode_variants(
        *(
            {"kind": lit(kind), "run": when(conditions[kind], col(kind))}
            for kind in conditions
        )
    )
    with bounded_partition_size(games.sparkSession, 2 * games.count()):
        with_streak_ids = with_running_totals(
            results, ["club_id"], GAME_ORDER, **break_flags
        )
    streaks = (
        with_streak_ids.select("club_id", "match_date", streak_keys)
        .dropna(subset="run")
        .groupBy("club_id", "kind", "run")
        .agg(count("*").alias("length"), F.min("match_date").alias("began"))
    )

    def when_kind(kind: str, value: Column) -> Column:
        return when(col("kind") == kind, value)

    length = col("length")
    return streaks.groupBy("club_id").agg(
        *(
            zeroifnull(F.max(when_kind(kind, length))).alias(f"longest_{kind}")
            for kind in conditions
        ),
        F.min(when_kind("winning", struct(-length, "began")))["began"].alias(
            "winning_from"
        ),
    )


def club_rest_days(games: DataFrame) -> DataFrame:
    """Return each club's rest days before each game and its game count in the previous 14 days.

    Includes games without a score. The windows run over match days rather than games, so their
    partition size is bounded by the date range.
    """
    fixtures = unique_games(games).filter(has_two_clubs() & isnotnull("match_date"))
    appearances = materialize(
        unpivot_home_away(fixtures).select("game_id", "club_id", "match_date")
    )
    club_window = Window.partitionBy("club_id").orderBy("day")
    daily_stats = (
        appearances.groupBy("club_id", "match_date")
        .agg(count("*").alias("games"), F.min("game_id").alias("first_game_id"))
        .withColumn("day", unix_date("match_date"))
        .withColumns(
            {
                "gap": col("day") - lag("day").over(club_window),
                "load": F.sum("games").over(
                    club_window.rangeBetween(-CONGESTION_DAYS, -1)
                ),
            }
        )
    )
    is_first_game_of_day = col("game_id") == col("first_game_id")
    return appearances.join(daily_stats, ["club_id", "match_date"], "left").select(
        "game_id",
        "club_id",
        "match_date",
        when(is_first_game_of_day, col("gap")).otherwise(0).alias("rest_days"),
        zeroifnull("load").alias("games_last_14_days"),
    )


def compute_club_season_trend(games: DataFrame) -> DataFrame:
    """Return each club's points per game and main competition by season, with prior-year values."""
    season_games = valid_games(games).withColumn(
        "season_year", season_year(col("season"))
    )
    main_competition = F.min(struct(-col("played"), "competition_id"))["competition_id"]
    season_stats = (
        unpivot_home_away(season_games.dropna(subset=["competition_id", "season_year"]))
        .groupBy("club_id", "season_year", "competition_id")
        .agg(count("*").alias("played"), F.sum("points").alias("points"))
        .groupBy("club_id", "season_year")
        .agg(
            F.sum("played").alias("played"),
            (F.sum("points") / F.sum("played")).alias("points_per_game"),
            main_competition.alias("main_competition_id"),
        )
    )
    prior_year_window = (
        Window.partitionBy("club_id").orderBy("season_year").rangeBetween(-1, -1)
    )
    return season_stats.withColumns(
        {
            "previous_competition_id": first("main_competition_id").over(
                prior_year_window
            ),
            "previous_points_per_game": first("points_per_game").over(
                prior_year_window
            ),
        }
    )
