"""Shared fragments of the DuckDB reference SQL, which favors clarity over performance.

Each package's `sql` module has one statement per query, named after that query. Jobs never run
them: they are an independent implementation that the tests compare Spark results against.
"""

GAME_COLUMNS = (
    "game_id, competition_id, season, date, home_club_id, away_club_id, "
    "home_club_goals, away_club_goals"
)
RESULT = """CASE WHEN home_club_goals > away_club_goals THEN 'Home Win'
    WHEN home_club_goals < away_club_goals THEN 'Away Win' ELSE 'Draw' END"""
GOALS = "coalesce(home_club_goals::BIGINT, 0) + coalesce(away_club_goals, 0)"
IS_COUNTED_GAME = (
    "home_club_goals >= 0 AND away_club_goals >= 0 AND home_club_id <> away_club_id"
)


def day(expr: str) -> str:
    """Build an expression that parses a string's leading ISO date, or yields null if invalid."""
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN TRY_CAST(left({expr}, 10) AS DATE) END"""


def strip_sql(expr: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\x09-\x0d\x1c-\x1f\x85\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def number(expr: str) -> str:
    """Build an expression that parses a numeric string as a double, or yields null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DOUBLE) END"


def deduplicate_sql(table: str, key: str, within: str = "NULL") -> str:
    """Build a subquery that drops exact duplicates, then all rows with a null or non-unique key."""
    return f"""(SELECT * FROM (SELECT DISTINCT * FROM {table}) WHERE {key} IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY {key}, {within}) = 1)"""


def text_surrogate_keys_sql(source: str, column: str, key: str) -> str:
    """Build a subquery that assigns a surrogate key to each distinct value of a string column."""
    return f"""(SELECT row_number() OVER (
            ORDER BY CASE WHEN all_numbers THEN {number(column)} END NULLS LAST, {column} NULLS LAST
        ) AS {key}, {column}
        FROM (SELECT *,
                bool_and({column} IS NULL OR {number(column)} IS NOT NULL) OVER () AS all_numbers
            FROM (SELECT DISTINCT {column} FROM {source})))"""


def date_surrogate_keys_sql(source: str) -> str:
    """Build a subquery that assigns a surrogate key to each distinct match date in `source`."""
    return f"""(SELECT row_number() OVER (ORDER BY match_date NULLS LAST) AS date_id, match_date
        FROM (SELECT DISTINCT {DAY} AS match_date FROM {source} WHERE {IS_DATE_VALID_OR_NULL}))"""


def fact_match_sql(source: str) -> str:
    """Build the match fact table subquery from `source`, appending `match_date` and `season`."""
    return f"""(SELECT game_id AS match_id, home_club_goals AS home_goals,
            away_club_goals AS away_goals, home_club_id, away_club_id, competition_id,
            date_id, season_id, d.match_date, s.season
        FROM (SELECT *, {DAY} AS match_date FROM {source} WHERE {IS_DATE_VALID_OR_NULL}) g
        JOIN {date_surrogate_keys_sql(source)} d ON g.match_date IS NOT DISTINCT FROM d.match_date
        JOIN {text_surrogate_keys_sql(source, "season", "season_id")} s
            ON g.season IS NOT DISTINCT FROM s.season)"""


def latest_updates_sql(condition: str) -> str:
    """Build a subquery that selects each game's latest update among those matching `condition`."""
    return f"""(SELECT * FROM game_updates WHERE game_id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (
            PARTITION BY game_id ORDER BY updated_at DESC NULLS LAST, delivery_id DESC) = 1)"""


def upsert_games_sql(games: str, updates: str) -> str:
    """Build a subquery that upserts `updates` into `games`. Expects at most one update per game."""
    return f"""(SELECT {GAME_COLUMNS} FROM {games}
        WHERE game_id NOT IN (SELECT game_id FROM {updates})
        UNION ALL SELECT {GAME_COLUMNS} FROM {updates})"""


def unpivot_clubs_sql(games: str) -> str:
    """Build a subquery that unpivots each game into one row per club, with goals and points."""
    return f"""(SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM (
        SELECT *, home_club_id AS club_id, away_club_id AS opponent_id,
            home_club_goals::BIGINT AS gf, away_club_goals::BIGINT AS ga FROM {games}
        UNION ALL
        SELECT *, away_club_id, home_club_id, away_club_goals, home_club_goals FROM {games}))"""


DAY = day("date")
IS_DATE_VALID_OR_NULL = f"(date IS NULL OR {DAY} IS NOT NULL)"
HAS_VALID_NATURAL_KEYS = (
    f"({DAY} IS NOT NULL AND length(season) <= 20 AND length(competition_id) <= 50)"
)

UNIQUE_GAMES = deduplicate_sql("games", "game_id")
UNIQUE_CLUBS = deduplicate_sql("clubs", "club_id")
UNIQUE_COMPETITIONS = deduplicate_sql("competitions", "competition_id")
UNIQUE_PLAYERS = deduplicate_sql("players", "player_id")
UNIQUE_CLUB_SNAPSHOTS = deduplicate_sql(
    "club_snapshots", "club_id", within="snapshot_date"
)
LOADABLE_GAMES = f"(SELECT * FROM {UNIQUE_GAMES} WHERE {IS_DATE_VALID_OR_NULL})"
COUNTED_GAMES = (
    f"(SELECT *, {DAY} AS match_date FROM {UNIQUE_GAMES} WHERE {IS_COUNTED_GAME})"
)
DATED_GAMES = f"(SELECT * FROM {COUNTED_GAMES} WHERE match_date IS NOT NULL)"
LATEST_VALID_UPDATES = latest_updates_sql(IS_DATE_VALID_OR_NULL)
