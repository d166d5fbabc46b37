"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starforge.reports import form, members, results, standings
from starforge.sources.tables import read_table, read_tables


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the league table for each competition and season."""
    return standings.league_table(read_table(spark, data_dir, "games"))


def standings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's cumulative points and position after each match day of a season."""
    return standings.standings_by_day(read_table(spark, data_dir, "games"))


def club_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's recent form before each game."""
    return form.club_form(read_table(spark, data_dir, "games"))


def club_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's longest winning, unbeaten and losing streaks."""
    return form.club_streaks(read_table(spark, data_dir, "games"))


def club_rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's rest days before each game and its game count in the previous 14 days."""
    return form.club_rest_days(read_table(spark, data_dir, "games"))


def club_season_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's season performance alongside the prior year's."""
    return form.compute_club_season_trend(read_table(spark, data_dir, "games"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of clubs that have played each other."""
    return results.compute_head_to_head(read_table(spark, data_dir, "games"))


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return game, result and goal counts by country, competition and season, with subtotals."""
    return results.compute_results_rollup(
        **read_tables(spark, data_dir, "games", "competitions")
    )


def calendar_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring and home advantage metrics by year, month and weekday."""
    return results.compute_calendar_cube(read_table(spark, data_dir, "games"))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each final score per competition."""
    return results.compute_scoreline_distribution(read_table(spark, data_dir, "games"))


def biggest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten biggest wins in each competition."""
    return results.find_biggest_wins(**read_tables(spark, data_dir, "games", "clubs"))


def match_club_names_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game with its club names as of the match date."""
    return members.match_club_names_as_of(
        **read_tables(spark, data_dir, "games", "club_snapshots")
    )


def market_value_vs_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return points per game by club market value decile."""
    return members.market_value_vs_results(
        **read_tables(spark, data_dir, "games", "clubs")
    )


def player_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player counts by country of birth and citizenship."""
    return members.compute_player_country_flows(read_table(spark, data_dir, "players"))
