"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from starforge.sql import (
    IS_COUNTED_GAME,
    DAY,
    LATEST_VALID_UPDATES,
    GAME_COLUMNS,
    IS_DATE_VALID_OR_NULL,
    RESULT,
    UNIQUE_GAMES,
    latest_updates_sql,
    date_surrogate_keys_sql,
    text_surrogate_keys_sql,
    unpivot_clubs_sql,
    upsert_games_sql,
)

STREAM_FACT_UPSERT = f"""
SELECT * REPLACE ({DAY} AS date)
FROM (SELECT {GAME_COLUMNS}, {RESULT} AS result, delivery_id, updated_at FROM {LATEST_VALID_UPDATES})
"""

STREAM_TEN_MINUTE_COUNTS = """
SELECT to_timestamp(floor(epoch(updated_at) / 600) * 600) AS window_start, count(*) AS n_deliveries,
    count(DISTINCT game_id) AS n_games,
    count(*) FILTER (epoch_us(received_at) - epoch_us(updated_at) > 600000000) AS n_late,
    max(received_at) AS last_received_at
FROM game_updates WHERE updated_at IS NOT NULL GROUP BY ALL
"""

STREAM_STAR_LOOKUP = f"""
SELECT delivery_id, game_id AS match_id, if({IS_DATE_VALID_OR_NULL}, date_id, NULL) AS date_id, season_id,
    NOT {IS_DATE_VALID_OR_NULL} OR d.date_id IS NULL OR season_id IS NULL AS unresolved
FROM game_updates u
LEFT JOIN {date_surrogate_keys_sql("games")} d ON match_date IS NOT DISTINCT FROM {DAY}
LEFT JOIN {text_surrogate_keys_sql("games", "season", "season_id")} s
    ON s.season IS NOT DISTINCT FROM u.season
"""

STREAM_LEAGUE_TABLE = f"""
WITH counted AS (SELECT * FROM {upsert_games_sql(UNIQUE_GAMES, latest_updates_sql("true"))} WHERE {IS_COUNTED_GAME})
SELECT competition_id, season, club_id, count(*) AS played, sum(pts)::BIGINT AS points,
    sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against
FROM {unpivot_clubs_sql("counted")} GROUP BY ALL
"""
