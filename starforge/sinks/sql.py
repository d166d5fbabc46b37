"""DuckDB reference SQL for the storage queries."""

from starforge.sql import GAME_COLUMNS

APPEND_ROWS = f"SELECT {GAME_COLUMNS} FROM games UNION ALL SELECT {GAME_COLUMNS} FROM game_updates"
