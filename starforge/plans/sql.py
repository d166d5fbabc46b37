"""DuckDB reference SQL defining the expected results of the warehouse queries."""

from starforge.sql import (
    DAY,
    LATEST_VALID_UPDATES,
    GAME_COLUMNS,
    GOALS,
    LOADABLE_GAMES,
    IS_DATE_VALID_OR_NULL,
    RESULT,
    HAS_VALID_NATURAL_KEYS,
    UNIQUE_CLUB_SNAPSHOTS,
    UNIQUE_CLUBS,
    UNIQUE_COMPETITIONS,
    UNIQUE_GAMES,
    UNIQUE_PLAYERS,
    fact_match_sql,
    date_surrogate_keys_sql,
    text_surrogate_keys_sql,
    strip_sql,
    upsert_games_sql,
)

STAR_DIM_SEASON = (
    f"SELECT * FROM {text_surrogate_keys_sql('games', 'season', 'season_id')}"
)

STAR_DIM_TIME = f"""
SELECT *, year(match_date)::INT AS year, month(match_date)::INT AS month,
    day(match_date)::INT AS day, dayname(match_date) AS day_of_week
FROM {date_surrogate_keys_sql("games")}
"""

STAR_DIM_CLUB = f"SELECT club_id, {strip_sql('name')} AS club_name FROM clubs"

STAR_DIM_COMPETITION = """
SELECT competition_id, name AS competition_name, country_name AS country FROM competitions
"""

STAR_FACT_MATCH = (
    f"SELECT * EXCLUDE (match_date, season) FROM {fact_match_sql('games')}"
)

NATURAL_DIM_TIME = f"SELECT match_date AS date, match_date AS time_id FROM {date_surrogate_keys_sql('games')}"

NATURAL_DIM_SEASON = """
SELECT DISTINCT season, season AS season_id FROM games WHERE season IS NULL OR length(season) <= 20
"""

NATURAL_DIM_PLAYERS = """
SELECT player_id, name, country_of_birth, country_of_citizenship
FROM players WHERE player_id IS NULL OR length(player_id) <= 50
"""

NATURAL_DIM_CLUBS = """
SELECT club_id::VARCHAR AS club_id, name, total_market_value, squad_size FROM clubs
"""

NATURAL_DIM_COMPETITIONS = """
SELECT DISTINCT competition_id, 'N/A' AS competition_name
FROM games WHERE competition_id IS NULL OR length(competition_id) <= 50
"""

NATURAL_FACT_MATCHES = f"""
SELECT game_id::VARCHAR AS game_id, {DAY} AS date, season, competition_id,
    home_club_id::VARCHAR AS home_club_id, away_club_id::VARCHAR AS away_club_id,
    home_club_goals, away_club_goals, {RESULT} AS result
FROM games
WHERE {IS_DATE_VALID_OR_NULL} AND coalesce(length(season), 0) <= 20
    AND coalesce(length(competition_id), 0) <= 50
"""

FULL_REFRESH = f"""
WITH refreshed AS {upsert_games_sql(LOADABLE_GAMES, LATEST_VALID_UPDATES)}
SELECT * EXCLUDE (match_date, season) FROM {fact_match_sql("refreshed")}
"""

STAR_REFRESH_GATE = f"""
WITH keyed AS (
    SELECT 'fact_match' AS table_name, game_id::VARCHAR AS id, NOT {IS_DATE_VALID_OR_NULL} AS bad FROM games
    UNION ALL SELECT 'dim_club', club_id::VARCHAR, false FROM clubs
    UNION ALL SELECT 'dim_competition', competition_id, false FROM competitions
    UNION ALL SELECT 'dim_season', season_id::VARCHAR, false FROM ({STAR_DIM_SEASON})
    UNION ALL SELECT 'dim_time', date_id::VARCHAR, false FROM ({STAR_DIM_TIME})
), audit AS (
    SELECT table_name, count(bad) AS row_count,
        count(bad) FILTER (id IS NULL) AS null_key_rows,
        count(id) FILTER (copies > 1) AS repeated_key_rows,
        count(*) FILTER (bad) AS bad_date_rows
    FROM (VALUES ('fact_match'), ('dim_club'), ('dim_competition'), ('dim_season'), ('dim_time'))
        t(table_name)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY table_name, id) AS copies FROM keyed)
        USING (table_name)
    GROUP BY table_name
)
SELECT *, sum(null_key_rows + repeated_key_rows + bad_date_rows) OVER () = 0 AS accepted FROM audit
"""

STAR_LOAD_WITH_QUARANTINE = f"""
SELECT m.*, {strip_sql("h.name")} AS home_club_name, {strip_sql("a.name")} AS away_club_name,
    c.name AS competition_name, c.country_name AS country
FROM {fact_match_sql(LOADABLE_GAMES)} m
LEFT JOIN {UNIQUE_CLUBS} h ON h.club_id = m.home_club_id
LEFT JOIN {UNIQUE_CLUBS} a ON a.club_id = m.away_club_id
LEFT JOIN {UNIQUE_COMPETITIONS} c ON c.competition_id = m.competition_id
"""

LOAD_ROW_COUNTS = f"""
WITH entities AS (
    SELECT 'fact_match' AS table_name, count(*) AS row_count FROM {LOADABLE_GAMES}
    UNION ALL SELECT 'dim_club', count(*) FROM {UNIQUE_CLUBS}
    UNION ALL SELECT 'dim_competition', count(*) FROM {UNIQUE_COMPETITIONS}
)
SELECT * FROM entities
UNION ALL SELECT 'dim_time', count(*) FROM {date_surrogate_keys_sql(LOADABLE_GAMES)}
UNION ALL SELECT 'dim_season', count(*) FROM (SELECT DISTINCT season FROM {LOADABLE_GAMES})
UNION ALL SELECT 'quarantine', (SELECT count(*) FROM (SELECT DISTINCT * FROM games))
    + (SELECT count(*) FROM (SELECT DISTINCT * FROM clubs))
    + (SELECT count(*) FROM (SELECT DISTINCT * FROM competitions))
    - (SELECT sum(row_count)::BIGINT FROM entities)
"""

NATURAL_LOAD_WITH_QUARANTINE = f"""
WITH loaded AS (SELECT * FROM {UNIQUE_GAMES} WHERE {HAS_VALID_NATURAL_KEYS}),
sources(table_name, stored, total, different) AS (
    SELECT 'fact_matches', (SELECT count(*) FROM loaded),
        (SELECT count(*) FROM games), (SELECT count(*) FROM (SELECT DISTINCT * FROM games))
    UNION ALL
    SELECT 'dim_players', (SELECT count(*) FROM {UNIQUE_PLAYERS} WHERE length(player_id) <= 50),
        (SELECT count(*) FROM players), (SELECT count(*) FROM (SELECT DISTINCT * FROM players))
    UNION ALL
    SELECT 'dim_clubs', (SELECT count(*) FROM {UNIQUE_CLUBS}),
        (SELECT count(*) FROM clubs), (SELECT count(*) FROM (SELECT DISTINCT * FROM clubs))
)
SELECT table_name, stored AS row_count, total - different AS collapsed_rows,
    different - stored AS quarantined_rows
FROM sources
UNION ALL SELECT 'dim_time', count(DISTINCT {DAY}), 0, 0 FROM loaded
UNION ALL SELECT 'dim_season', count(DISTINCT season), 0, 0 FROM loaded
UNION ALL SELECT 'dim_competitions', count(DISTINCT competition_id), 0, 0 FROM loaded
"""

FACT_UPSERT = f"""
WITH earlier AS (
    SELECT * REPLACE ({DAY} AS date) FROM (SELECT {GAME_COLUMNS} FROM {LOADABLE_GAMES})
), later AS (
    SELECT * REPLACE ({DAY} AS date) FROM {upsert_games_sql(LOADABLE_GAMES, LATEST_VALID_UPDATES)}
)
SELECT *, {RESULT} AS result, CASE
    WHEN game_id NOT IN (SELECT game_id FROM earlier) THEN 'inserted'
    WHEN game_id IN (SELECT game_id FROM (FROM later EXCEPT FROM earlier)) THEN 'updated'
    ELSE 'unchanged' END AS action
FROM later
"""

SEASON_PARTITION_REFRESH = f"""
WITH stored AS {LOADABLE_GAMES}, applied AS {LATEST_VALID_UPDATES}
SELECT season, count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    sum(if(is_after, {GOALS}, 0))::BIGINT AS goals_after,
    bool_or(game_id IN (SELECT game_id FROM applied)) AS rewritten
FROM (SELECT {GAME_COLUMNS}, false AS is_after FROM stored
    UNION ALL SELECT *, true FROM {upsert_games_sql("stored", "applied")})
GROUP BY season
"""

_NEW_SEASONS = "(SELECT season FROM game_updates EXCEPT SELECT season FROM games)"

STABLE_DIMENSION_KEYS = f"""
WITH days AS {date_surrogate_keys_sql("games")}, seasons AS ({STAR_DIM_SEASON})
SELECT 'dim_time' AS dimension, date_id AS member_id, match_date::VARCHAR AS member, false AS is_new
FROM days
UNION ALL
SELECT 'dim_time', (SELECT count(*) FROM days) + row_number() OVER (ORDER BY match_date NULLS LAST),
    match_date::VARCHAR, true
FROM (SELECT match_date FROM {date_surrogate_keys_sql("game_updates")} EXCEPT SELECT match_date FROM days)
UNION ALL
SELECT 'dim_season', season_id, season, false FROM seasons
UNION ALL
SELECT 'dim_season', (SELECT count(*) FROM seasons) + place, season, true
FROM {text_surrogate_keys_sql(_NEW_SEASONS, "season", "place")}
"""

INFERRED_CLUB_MEMBERS = f"""
SELECT club_id, {strip_sql("name")} AS club_name, false AS is_inferred FROM {UNIQUE_CLUBS}
UNION ALL
SELECT club_id, 'N/A', true
FROM (SELECT home_club_id AS club_id FROM games UNION SELECT away_club_id FROM games
    EXCEPT SELECT club_id FROM {UNIQUE_CLUBS})
WHERE club_id IS NOT NULL
"""

DIM_CLUBS_UPSERT = f"""
SELECT club_id, name, total_market_value, squad_size,
    min(snapshot_date) OVER club AS first_seen, snapshot_date AS last_seen
FROM {UNIQUE_CLUB_SNAPSHOTS}
WINDOW club AS (PARTITION BY club_id)
QUALIFY snapshot_date = max(snapshot_date) OVER club
"""

CLUB_NAME_HISTORY = f"""
WITH openings AS (
    SELECT * FROM (
        SELECT club_id, {strip_sql("name")} AS club_name, snapshot_date FROM {UNIQUE_CLUB_SNAPSHOTS})
    WINDOW club AS (PARTITION BY club_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER club = 1 OR club_name IS DISTINCT FROM lag(club_name) OVER club
)
SELECT club_id, (row_number() OVER club)::INT AS version, club_name, snapshot_date AS valid_from,
    lead(snapshot_date) OVER club AS valid_to, lead(snapshot_date) OVER club IS NULL AS is_current
FROM openings
WINDOW club AS (PARTITION BY club_id ORDER BY snapshot_date)
"""

COMPETITION_HISTORY = """
WITH exports AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place
    FROM (SELECT DISTINCT snapshot_date FROM competition_snapshots)
), chosen AS (
    SELECT * FROM competition_snapshots JOIN exports USING (snapshot_date)
    WHERE competition_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY competition_id, snapshot_date ORDER BY name NULLS LAST, country_name NULLS LAST
    ) = 1
), runs AS (
    SELECT competition_id, name, country_name, min(snapshot_date) AS valid_from, max(place) AS ends
    FROM (SELECT *, place - row_number() OVER (
        PARTITION BY competition_id, name, country_name ORDER BY place) AS run FROM chosen)
    GROUP BY competition_id, name, country_name, run
)
SELECT competition_id, valid_from, snapshot_date AS valid_to, name AS competition_name,
    country_name AS country, snapshot_date IS NULL AS is_current
FROM runs LEFT JOIN exports ON place = ends + 1
"""
