"""DuckDB SQL equivalents of the reports."""

from starforge.sql import (
    COUNTED_GAMES,
    DATED_GAMES,
    DAY,
    GOALS,
    RESULT,
    UNIQUE_CLUB_SNAPSHOTS,
    UNIQUE_CLUBS,
    UNIQUE_COMPETITIONS,
    UNIQUE_GAMES,
    UNIQUE_PLAYERS,
    number,
    unpivot_clubs_sql,
    strip_sql,
)

LEAGUE_TABLE = f"""
SELECT *, rank() OVER (PARTITION BY competition_id, season
    ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS position
FROM (
    SELECT competition_id, season, club_id, count(*) AS played, count(*) FILTER (gf > ga) AS won,
        count(*) FILTER (gf = ga) AS drawn, count(*) FILTER (gf < ga) AS lost,
        sum(gf)::BIGINT AS goals_for, sum(ga)::BIGINT AS goals_against, sum(pts)::BIGINT AS points
    FROM {unpivot_clubs_sql(COUNTED_GAMES)} GROUP BY ALL
)
"""

STANDINGS_BY_DAY = f"""
WITH totals AS (
    SELECT DISTINCT competition_id, season, club_id, match_date, count(*) OVER so_far AS played,
        (sum(pts) OVER so_far)::BIGINT AS points,
        (sum(gf - ga) OVER so_far)::BIGINT AS goal_difference
    FROM {unpivot_clubs_sql(DATED_GAMES)}
    WINDOW so_far AS (PARTITION BY competition_id, season, club_id ORDER BY match_date)
)
SELECT t.*, 1 + count(DISTINCT o.club_id) AS position
FROM totals t LEFT JOIN totals o
    ON o.competition_id IS NOT DISTINCT FROM t.competition_id
    AND o.season IS NOT DISTINCT FROM t.season
    AND o.match_date <= t.match_date AND o.points > t.points
GROUP BY ALL
"""

CLUB_FORM = f"""
SELECT game_id, club_id,
    coalesce(string_agg(if(gf > ga, 'W', if(gf = ga, 'D', 'L')), '') OVER recent, '') AS form,
    coalesce(sum(pts) OVER recent, 0)::BIGINT AS form_points,
    coalesce(sum(gf - ga) OVER recent, 0)::BIGINT AS form_goal_difference
FROM {unpivot_clubs_sql(DATED_GAMES)}
WINDOW recent AS (
    PARTITION BY club_id ORDER BY match_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def _longest_streak_sql(letters: str) -> str:
    streaks = f"regexp_extract_all(results, '[{letters}]+')"
    return f"coalesce(list_max([length(run) FOR run IN {streaks}]), 0)"


CLUB_STREAKS = f"""
SELECT club_id, {_longest_streak_sql("W")} AS longest_winning, {_longest_streak_sql("WD")} AS longest_unbeaten,
    {_longest_streak_sql("L")} AS longest_losing,
    if(results LIKE '%W%', days[instr(results, repeat('W', {_longest_streak_sql("W")}))], NULL) AS winning_from
FROM (
    SELECT club_id, list(match_date ORDER BY match_date) AS days,
        string_agg(if(gf > ga, 'W', if(gf = ga, 'D', 'L')), '' ORDER BY match_date, game_id)
            AS results
    FROM {unpivot_clubs_sql(DATED_GAMES)} GROUP BY club_id
)
"""

CLUB_REST_DAYS = f"""
WITH fixtures AS (
    SELECT *, {DAY} AS match_date FROM {UNIQUE_GAMES}
    WHERE home_club_id <> away_club_id AND {DAY} IS NOT NULL
)
SELECT game_id, club_id, match_date,
    (match_date - lag(match_date) OVER (PARTITION BY club_id ORDER BY match_date, game_id))::INT
        AS rest_days,
    count(*) OVER (PARTITION BY club_id ORDER BY match_date - DATE '1970-01-01'
        RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING) AS games_last_14_days
FROM {unpivot_clubs_sql("fixtures")}
"""

CLUB_SEASON_TREND = f"""
WITH entries AS (
    SELECT club_id, TRY_CAST(season AS INT) AS season_year, competition_id,
        count(*) AS n, sum(pts) AS pts
    FROM {unpivot_clubs_sql(COUNTED_GAMES)}
    WHERE competition_id IS NOT NULL AND regexp_full_match(season, '[0-9]{{4}}')
    GROUP BY ALL
), seasons AS (
    SELECT club_id, season_year, sum(n)::BIGINT AS played, sum(pts) / sum(n) AS points_per_game,
        first(competition_id ORDER BY n DESC, competition_id) AS main_competition_id
    FROM entries GROUP BY club_id, season_year
)
SELECT s.*, p.main_competition_id AS previous_competition_id,
    p.points_per_game AS previous_points_per_game
FROM seasons s LEFT JOIN seasons p ON p.club_id = s.club_id AND p.season_year = s.season_year - 1
"""

HEAD_TO_HEAD = f"""
SELECT club_id AS club_a, opponent_id AS club_b, count(*) AS meetings,
    count(*) FILTER (gf > ga) AS a_wins, count(*) FILTER (gf = ga) AS draws,
    count(*) FILTER (gf < ga) AS b_wins, sum(gf)::BIGINT AS a_goals, sum(ga)::BIGINT AS b_goals,
    max(match_date) AS last_met
FROM {unpivot_clubs_sql(COUNTED_GAMES)} WHERE club_id < opponent_id GROUP BY ALL
"""

RESULTS_ROLLUP = f"""
SELECT (grouping(country) + grouping(competition_id) + grouping(season))::INT AS level,
    country, competition_id, season, count(*) AS matches,
    count(*) FILTER (result = 'Home Win') AS home_wins,
    count(*) FILTER (result = 'Away Win') AS away_wins,
    count(*) FILTER (result = 'Draw') AS draws,
    count(*) FILTER (home_club_goals IS NULL OR away_club_goals IS NULL) AS unscored,
    coalesce(sum({GOALS}), 0)::BIGINT AS goals
FROM (SELECT g.*, country_name AS country, {RESULT} AS result
    FROM {UNIQUE_GAMES} g LEFT JOIN {UNIQUE_COMPETITIONS} USING (competition_id))
GROUP BY ROLLUP (country, competition_id, season)
"""

CALENDAR_CUBE = f"""
SELECT year, month, day_of_week, count(*) AS matches, sum({GOALS}) / matches AS goals_per_match,
    count(*) FILTER (home_club_goals > away_club_goals) / matches AS home_win_share,
    count(*) FILTER (home_club_goals < away_club_goals) / matches AS away_win_share
FROM (SELECT *, year(match_date)::INT AS year, month(match_date)::INT AS month,
    dayname(match_date) AS day_of_week FROM {DATED_GAMES})
GROUP BY CUBE (year, month, day_of_week)
HAVING count(*) > 0
"""

SCORELINE_DISTRIBUTION = f"""
SELECT *, matches / sum(matches) OVER competition AS share,
    matches = max(matches) OVER competition AS is_most_common
FROM (SELECT competition_id, home_club_goals AS home_goals, away_club_goals AS away_goals,
    count(*) AS matches FROM {COUNTED_GAMES} GROUP BY ALL)
WINDOW competition AS (PARTITION BY competition_id)
"""

BIGGEST_WINS = f"""
SELECT competition_id,
    (row_number() OVER (PARTITION BY competition_id ORDER BY gf - ga DESC, gf DESC, game_id))::INT
        AS place,
    game_id, {strip_sql("w.name")} AS winner_name, {strip_sql("l.name")} AS loser_name,
    gf::INT AS winner_goals, (gf - ga)::INT AS margin
FROM {unpivot_clubs_sql(COUNTED_GAMES)} s
LEFT JOIN {UNIQUE_CLUBS} w ON w.club_id = s.club_id
LEFT JOIN {UNIQUE_CLUBS} l ON l.club_id = s.opponent_id
WHERE gf > ga
QUALIFY place <= 10
"""


def _club_name_as_of_sql(club_id_col: str) -> str:
    return f"""(SELECT {strip_sql("name")} FROM snapshots
        WHERE club_id = {club_id_col} AND snapshot_date <= match_date
        ORDER BY snapshot_date DESC LIMIT 1)"""


MATCH_CLUB_NAMES_AS_OF = f"""
WITH snapshots AS {UNIQUE_CLUB_SNAPSHOTS}
SELECT game_id, match_date, {_club_name_as_of_sql("home_club_id")} AS home_club_name,
    {_club_name_as_of_sql("away_club_id")} AS away_club_name
FROM (SELECT *, {DAY} AS match_date FROM {UNIQUE_GAMES})
"""

MARKET_VALUE_VS_RESULTS = f"""
WITH valued AS (
    SELECT club_id, {number("total_market_value")} AS worth, count(*) AS n, sum(pts) AS pts
    FROM {UNIQUE_CLUBS} JOIN {unpivot_clubs_sql(COUNTED_GAMES)} USING (club_id)
    WHERE {number("total_market_value")} > 0 GROUP BY ALL
)
SELECT band::INT AS band, count(*) AS n_clubs, min(worth) AS min_value, max(worth) AS max_value,
    sum(n)::BIGINT AS played, sum(pts) / sum(n) AS points_per_game
FROM (SELECT *, 10 * (row_number() OVER (ORDER BY worth, club_id) - 1) // count(*) OVER () + 1
    AS band FROM valued)
GROUP BY band
"""

PLAYER_COUNTRY_FLOWS = f"""
SELECT *, n_players / sum(n_players) OVER (PARTITION BY country_of_birth) AS share_of_birth_country,
    n_players / sum(n_players) OVER (PARTITION BY country_of_citizenship) AS share_of_citizenship
FROM (SELECT country_of_birth, country_of_citizenship, count(*) AS n_players
    FROM {UNIQUE_PLAYERS} GROUP BY ALL)
"""
