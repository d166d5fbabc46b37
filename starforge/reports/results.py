"""Match result reports by club pair, competition and calendar period."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
    month,
    row_number,
    year,
    zeroifnull,
)

from starforge.functions.dates import weekday_name
from starforge.functions.results import (
    AWAY_WIN,
    DRAW,
    HOME_WIN,
    match_result,
    total_goals,
)
from starforge.matches import (
    club_names,
    valid_games,
    pairings,
    unpivot_home_away,
    unique_games,
)
from starforge.operators.dedupe import drop_duplicates_and_conflicts
from starforge.operators.frames import named
from starforge.operators.joins import join_dimension_attributes
from starforge.scratch import materialize


def compute_head_to_head(games: DataFrame) -> DataFrame:
    """Return the all-time record for each pair of opponents; `club_a` has the smaller id."""
    a_goals = col("a_goals")
    b_goals = col("b_goals")
    return (
        pairings(valid_games(games))
        .groupBy("club_a", "club_b")
        .agg(
            count("*").alias("meetings"),
            count_if(a_goals > b_goals).alias("a_wins"),
            count_if(a_goals == b_goals).alias("draws"),
            count_if(a_goals < b_goals).alias("b_wins"),
            F.sum(a_goals).alias("a_goals"),
            F.sum(b_goals).alias("b_goals"),
            F.max("match_date").alias("last_met"),
        )
    )


def compute_results_rollup(games: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return game, result and goal counts by country, competition and season, with subtotals.

    `level` is the number of rolled-up columns, which distinguishes subtotals from null keys.
    """
    home = col("home_club_goals")
    away = col("away_club_goals")
    result = match_result(home, away)
    metrics = {
        "matches": count("*"),
        "home_wins": count_if(result == HOME_WIN),
        "away_wins": count_if(result == AWAY_WIN),
        "draws": count_if(result == DRAW),
        "unscored": count_if(home.isNull() | away.isNull()),
        "goals": F.sum(total_goals(home, away)),
    }
    countries = drop_duplicates_and_conflicts(competitions, "competition_id").select(
        "competition_id", col("country_name").alias("country")
    )
    season_totals = materialize(
        unique_games(games)
        .groupBy("competition_id", "season")
        .agg(*named(metrics))
        .join(countries, "competition_id", "left")
    )
    hierarchy = ["country", "competition_id", "season"]
    sums = [zeroifnull(F.sum(name)).alias(name) for name in metrics]
    subtotals = season_totals.groupingSets(
        [hierarchy, hierarchy[:2], hierarchy[:1]], *hierarchy
    ).agg(bit_count(grouping_id()).alias("level"), *sums)
    # Unlike a rollup, a global aggregate returns a grand total row even for empty input.
    grand_total = season_totals.agg(lit(len(hierarchy)).alias("level"), *sums)
    all_levels = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return all_levels.select("level", *hierarchy, *metrics)


def compute_calendar_cube(games: DataFrame) -> DataFrame:
    """Cube scoring and home advantage metrics by year, month and weekday; null means all values.

    Games are pre-aggregated by date, so the cube expands one row per day instead of one per game.
    """
    home = col("home_club_goals")
    away = col("away_club_goals")
    day = col("match_date")
    daily_totals = (
        valid_games(games, dated=True)
        .groupBy(day)
        .agg(
            count("*").alias("games"),
            F.sum(total_goals(home, away)).alias("goals"),
            count_if(home > away).alias("home_wins"),
            count_if(home < away).alias("away_wins"),
        )
        .withColumns(
            {"year": year(day), "month": month(day), "day_of_week": weekday_name(day)}
        )
    )
    return daily_totals.cube("year", "month", "day_of_week").agg(
        F.sum("games").alias("matches"),
        (F.sum("goals") / F.sum("games")).alias("goals_per_match"),
        (F.sum("home_wins") / F.sum("games")).alias("home_win_share"),
        (F.sum("away_wins") / F.sum("games")).alias("away_win_share"),
    )


def compute_scoreline_distribution(games: DataFrame) -> DataFrame:
    """Return the frequency of each final score per competition and flag the most common ones."""
    score_counts = (
        valid_games(games)
        .groupBy(
            "competition_id",
            col("home_club_goals").alias("home_goals"),
            col("away_club_goals").alias("away_goals"),
        )
        .agg(count("*").alias("matches"))
    )
    competition_window = Window.partitionBy("competition_id")
    matches = col("matches")
    return score_counts.withColumns(
        {
            "share": matches / F.sum(matches).over(competition_window),
            "is_most_common": matches == F.max(matches).over(competition_window),
        }
    )


def find_biggest_wins(games: DataFrame, clubs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` biggest wins in each competition, with club names.

    Wins are ranked by margin, then goals scored, then lowest game id. Spark applies the limit in
    each task before the shuffle, so a large competition does not cause skew.
    """
    rank_window = Window.partitionBy("competition_id").orderBy(
        desc("margin"), desc("goals_for"), "game_id"
    )
    top_wins = (
        unpivot_home_away(valid_games(games))
        .filter(col("margin") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
    )
    name_lookup = materialize(club_names(clubs))
    dimensions = {
        "club_id": name_lookup.toDF("club_id", "winner_name"),
        "opponent_id": name_lookup.toDF("opponent_id", "loser_name"),
    }
    return join_dimension_attributes(top_wins, dimensions).select(
        "competition_id",
        "place",
        "game_id",
        "winner_name",
        "loser_name",
        col("goals_for").cast("int").alias("winner_goals"),
        col("margin").cast("int"),
    )
