"""DuckDB SQL equivalents of the cleaning queries."""

from starforge.sql import DAY, RESULT, number, strip_sql


def exact(expr: str) -> str:
    """Build SQL that parses a number as DECIMAL(38, 8), or null if invalid or out of range."""
    return f"CASE WHEN {number(expr)} IS NOT NULL THEN TRY_CAST({expr} AS DECIMAL(38, 8)) END"


def parse_integer_sql(expr: str, integer_type: str = "BIGINT") -> str:
    """Build SQL that parses an integer, or null if invalid, fractional or out of range."""
    return f"CASE WHEN ({exact(expr)}) % 1 = 0 THEN TRY_CAST({exact(expr)} AS {integer_type}) END"


NULLABLE_INT = f"""
SELECT row_id,
    {parse_integer_sql("home_club_id")} AS home_club_id, {parse_integer_sql("away_club_id")} AS away_club_id,
    {parse_integer_sql("home_club_goals")} AS home_club_goals, {parse_integer_sql("away_club_goals")} AS away_club_goals
FROM staged_games
"""

PARSE_DATE = f"SELECT game_id, date, {DAY} AS match_date FROM games"

DATE_PARTS = f"""
SELECT *, year(match_date)::INT AS year, month(match_date)::INT AS month,
    day(match_date)::INT AS day
FROM ({PARSE_DATE})
"""

WEEKDAY_NAME = f"SELECT *, dayname(match_date) AS day_of_week FROM ({PARSE_DATE})"

STRIP_WHITESPACE = f"SELECT club_id, name, {strip_sql('name')} AS club_name FROM clubs"

MATCH_RESULT = (
    f"SELECT game_id, home_club_goals, away_club_goals, {RESULT} AS result FROM games"
)
