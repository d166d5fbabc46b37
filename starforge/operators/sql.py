"""DuckDB SQL equivalents of the operator queries."""

from starforge.functions.sql import exact, parse_integer_sql
from starforge.functions.text import MISSING_TOKENS
from starforge.sql import (
    DAY,
    GAME_COLUMNS,
    day,
    fact_match_sql,
    number,
    text_surrogate_keys_sql,
)

CONFORM_FAILURES = f"""
SELECT * FROM (
    SELECT row_id, column_name, raw_value, CASE
        WHEN column_name = 'date' THEN if({day("raw_value")} IS NULL, 'bad_date', NULL)
        WHEN column_name = 'season' THEN if(length(raw_value) > 20, 'too_long', NULL)
        WHEN column_name = 'competition_id' THEN if(length(raw_value) > 50, 'too_long', NULL)
        WHEN {number("raw_value")} IS NULL THEN 'not_a_number'
        WHEN ({exact("raw_value")}) % 1 <> 0 THEN 'fraction'
        WHEN {parse_integer_sql("raw_value")} IS NULL THEN 'overflow'
        WHEN column_name LIKE '%goals' AND {parse_integer_sql("raw_value", "INT")} IS NULL THEN 'overflow'
    END AS reason
    FROM staged_games UNPIVOT (raw_value FOR column_name IN ({GAME_COLUMNS}))
    WHERE raw_value NOT IN {MISSING_TOKENS}
) WHERE reason IS NOT NULL
"""

CONFORM_SCHEMA = f"""
SELECT row_id, {parse_integer_sql("game_id")} AS game_id,
    if(competition_id IN {MISSING_TOKENS}, NULL, competition_id) AS competition_id,
    if(season IN {MISSING_TOKENS}, NULL, season) AS season,
    {DAY} AS date,
    {parse_integer_sql("home_club_id")} AS home_club_id,
    {parse_integer_sql("away_club_id")} AS away_club_id,
    {parse_integer_sql("home_club_goals", "INT")} AS home_club_goals,
    {parse_integer_sql("away_club_goals", "INT")} AS away_club_goals
FROM staged_games WHERE row_id NOT IN (SELECT row_id FROM ({CONFORM_FAILURES}))
"""

ATTACH_SEASON = """
SELECT f.game_id AS match_id, f.home_club_goals AS home_goals, f.away_club_goals AS away_goals,
    s.season
FROM games f JOIN games s ON f.game_id IS NOT DISTINCT FROM s.game_id
"""

PLAYER_SURROGATE_KEYS = (
    f"SELECT * FROM {text_surrogate_keys_sql('players', 'player_id', 'player_key')}"
)

PROJECT_COLUMNS = f"SELECT {GAME_COLUMNS} FROM games"

RENAME_COLUMNS = """
SELECT competition_id, name AS competition_name, country_name AS country, competition_kind
FROM competitions
"""

CONSTANT_COLUMN = "SELECT game_id, competition_id, 'N/A' AS competition_name FROM games"

DISTINCT_MEMBERS = "SELECT DISTINCT competition_id FROM games"

SORT_MEMBERS = f"SELECT season FROM {text_surrogate_keys_sql('games', 'season', 'place')} ORDER BY place"

NATURAL_KEY = "SELECT DISTINCT season, season AS season_id FROM games"

SURROGATE_KEY = f"SELECT * FROM {text_surrogate_keys_sql('games', 'competition_id', 'competition_key')}"

LOOKUP_SEASON_KEY = f"""
SELECT game_id, g.season, season_id
FROM games g JOIN {text_surrogate_keys_sql("games", "season", "season_id")} s
    ON g.season IS NOT DISTINCT FROM s.season
"""

LOOKUP_DATE_KEY = f"""
SELECT match_id AS game_id, match_date AS date, date_id FROM {fact_match_sql("games")}
"""
