"""DuckDB reference queries for the exact data quality checks."""

from starforge.sql import (
    DAY,
    GOALS,
    LOADABLE_GAMES,
    HAS_VALID_NATURAL_KEYS,
    UNIQUE_PLAYERS,
    strip_sql,
)

_INTEGER_COLUMNS = {
    "games": "game_id home_club_id away_club_id home_club_goals away_club_goals attendance",
    "clubs": "club_id squad_size",
}
_TEXT_COLUMNS = {
    "games": "competition_id season date round_name note",
    "clubs": "name total_market_value stadium_name",
    "competitions": "competition_id name country_name competition_kind",
    "players": "player_id name country_of_birth country_of_citizenship field_position",
}


def _build_profile_sql(columns_by_table: dict[str, str], min_max_sql: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}', '{column}', count(*), count(*) - count(x), count(DISTINCT x), "
        f"{min_max_sql} FROM (SELECT {column} AS x FROM {table})"
        for table, columns in columns_by_table.items()
        for column in columns.split()
    )


PRIMARY_KEY_CHECK = """
SELECT table_name, key_value, count(*) AS n_rows
FROM (SELECT 'games' AS table_name, game_id::VARCHAR AS key_value FROM games
    UNION ALL SELECT 'clubs', club_id::VARCHAR FROM clubs
    UNION ALL SELECT 'competitions', competition_id FROM competitions
    UNION ALL SELECT 'players', player_id FROM players)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
"""

ORPHAN_REFERENCES = """
SELECT column_name, key_value, count(*) AS n_rows
FROM (
    SELECT 'home_club_id' AS column_name, home_club_id::VARCHAR AS key_value
    FROM games ANTI JOIN clubs ON club_id = home_club_id
    UNION ALL
    SELECT 'away_club_id', away_club_id::VARCHAR
    FROM games ANTI JOIN clubs ON club_id = away_club_id
    UNION ALL
    SELECT 'competition_id', competition_id FROM games ANTI JOIN competitions USING (competition_id)
)
WHERE key_value IS NOT NULL
GROUP BY column_name, key_value
"""

COLUMN_PROFILE = f"""
SELECT * FROM (
    {_build_profile_sql(_INTEGER_COLUMNS, "min(x)::BIGINT, max(x)::BIGINT, NULL::INT")}
    UNION ALL {_build_profile_sql(_TEXT_COLUMNS, "NULL, NULL, max(length(x))::INT")}
) t(table_name, column_name, n_rows, n_null, n_distinct, min_value, max_value, max_length)
"""

GAME_RULE_VIOLATIONS = f"""
WITH g AS (
    SELECT *, {DAY} AS match_date,
        if(regexp_full_match(season, '[0-9]{{4}}'), TRY_CAST(season AS INT), NULL) AS season_year
    FROM games
)
SELECT game_id, 'unscored_draw' AS rule FROM g
    WHERE coalesce(home_club_goals, away_club_goals) IS NULL
UNION ALL SELECT game_id, 'half_score' FROM g
    WHERE (home_club_goals IS NULL) <> (away_club_goals IS NULL)
UNION ALL SELECT game_id, 'negative_goals' FROM g WHERE home_club_goals < 0 OR away_club_goals < 0
UNION ALL SELECT game_id, 'missing_club' FROM g WHERE home_club_id IS NULL OR away_club_id IS NULL
UNION ALL SELECT game_id, 'same_club' FROM g WHERE home_club_id = away_club_id
UNION ALL SELECT game_id, 'no_day' FROM g WHERE match_date IS NULL
UNION ALL SELECT game_id, 'odd_season' FROM g WHERE season_year IS NULL
UNION ALL SELECT game_id, 'outside_season' FROM g
    WHERE year(match_date) NOT IN (season_year, season_year + 1)
"""

DUPLICATE_FIXTURES = f"""
SELECT *, min(game_id) OVER fixture AS first_game_id, count(*) OVER fixture AS n_ids
FROM (
    SELECT DISTINCT competition_id, {DAY} AS match_date,
        least(home_club_id, away_club_id) AS club_a,
        greatest(home_club_id, away_club_id) AS club_b, game_id
    FROM games
    WHERE game_id IS NOT NULL AND competition_id IS NOT NULL
        AND home_club_id IS NOT NULL AND away_club_id IS NOT NULL AND {DAY} IS NOT NULL
)
WINDOW fixture AS (PARTITION BY competition_id, match_date, club_a, club_b)
QUALIFY n_ids > 1
"""

# DuckDB's levenshtein operates on bytes, so check for an edit at each code point instead.
SIMILAR_PLAYER_NAMES = f"""
WITH people AS (
    SELECT player_id, country_of_citizenship AS country, lower({strip_sql("name")}) AS spelling
    FROM {UNIQUE_PLAYERS} WHERE {strip_sql("name")} <> ''
), gaps AS (
    SELECT player_id, country, spelling, left(spelling, place) AS head,
        unnest([substr(spelling, place + 1), substr(spelling, place + 2)]) AS tail
    FROM (SELECT *, unnest(range(length(spelling) + 1)) AS place FROM people)
)
SELECT DISTINCT a.player_id AS player_a, b.player_id AS player_b,
    (a.spelling <> b.spelling)::INT AS distance
FROM gaps a JOIN gaps b USING (country, head, tail)
WHERE a.player_id < b.player_id
"""

CLUB_SNAPSHOT_DIFF = """
WITH exports AS (
    SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM club_snapshots)
), chosen AS (
    SELECT * FROM club_snapshots JOIN exports USING (snapshot_date) WHERE club_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY club_id, snapshot_date
        ORDER BY name NULLS LAST, total_market_value NULLS LAST, squad_size NULLS LAST) = 1
), compared AS (
    SELECT coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
        coalesce(n.club_id, o.club_id) AS club_id,
        if(o.club_id IS NULL, 'added', if(n.club_id IS NULL, 'removed', 'changed')) AS change,
        concat_ws(',',
            if(o.name IS DISTINCT FROM n.name, 'name', NULL),
            if(o.total_market_value IS DISTINCT FROM n.total_market_value,
                'total_market_value', NULL),
            if(o.squad_size IS DISTINCT FROM n.squad_size, 'squad_size', NULL)) AS differing
    FROM chosen o FULL JOIN chosen n ON o.club_id = n.club_id AND o.next_date = n.snapshot_date
)
SELECT snapshot_date, club_id, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE snapshot_date > (SELECT min(snapshot_date) FROM exports)
    AND (change <> 'changed' OR differing <> '')
"""

MODEL_RECONCILIATION = f"""
SELECT *, star_matches = natural_matches AND star_goals = natural_goals AS agrees
FROM (
    SELECT season, count(*) AS star_matches,
        count(*) FILTER {HAS_VALID_NATURAL_KEYS} AS natural_matches,
        sum({GOALS})::BIGINT AS star_goals,
        sum(if({HAS_VALID_NATURAL_KEYS}, {GOALS}, 0))::BIGINT AS natural_goals
    FROM {LOADABLE_GAMES} GROUP BY season
)
"""
