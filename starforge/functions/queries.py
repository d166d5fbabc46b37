"""Queries that preview how each cleaning step transforms raw source values during a load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starforge.functions import dates, numbers, results, text
from starforge.sources.tables import read_table


def nullable_int(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse raw goals and club IDs as integers; invalid values become null, or fail if `strict`."""
    columns = ("home_club_id", "away_club_id", "home_club_goals", "away_club_goals")
    parsed_cols = (
        numbers.whole_number(col(name), strict=strict).alias(name) for name in columns
    )
    return read_table(spark, data_dir, "staged_games").select("row_id", *parsed_cols)


def parse_date(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Return each game's raw and parsed date; invalid dates become null, or fail if `strict`."""
    match_date = dates.to_day(col("date"), strict=strict).alias("match_date")
    return read_table(spark, data_dir, "games").select("game_id", "date", match_date)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's date with its year, month and day of the month."""
    return parse_date(spark, data_dir).withColumns(dates.date_parts(col("match_date")))


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's date with its weekday name."""
    name = dates.weekday_name(col("match_date"))
    return parse_date(spark, data_dir).withColumn("day_of_week", name)


def strip_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's raw and whitespace-trimmed name."""
    club_name = text.strip_whitespace(col("name")).alias("club_name")
    return read_table(spark, data_dir, "clubs").select("club_id", "name", club_name)


def match_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's score and result label."""
    home = col("home_club_goals")
    away = col("away_club_goals")
    label = results.match_result(home, away).alias("result")
    return read_table(spark, data_dir, "games").select("game_id", home, away, label)
