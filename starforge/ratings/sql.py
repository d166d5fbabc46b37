"""DuckDB reference query for the exact connected components of the club graph."""

from starforge.sql import COUNTED_GAMES, unpivot_clubs_sql

CLUB_COMPONENTS = f"""
WITH RECURSIVE links AS (SELECT DISTINCT club_id, opponent_id FROM {unpivot_clubs_sql(COUNTED_GAMES)}),
reached(club_id, origin) AS (
    SELECT club_id, club_id FROM links GROUP BY club_id HAVING club_id < min(opponent_id)
    UNION
    SELECT opponent_id, origin FROM reached JOIN links USING (club_id) WHERE origin < opponent_id
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT club_id, min(origin) AS component_id FROM reached GROUP BY club_id)
"""
