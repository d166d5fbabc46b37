"""Tests for validating full exports in a landing directory and refreshing the star schema.

All exports, including the corrupt ones, are synthetic test data.
"""

import zipfile

import pytest

from starforge import cli
from starforge.plans import queries, scheduled
from starforge.schemas import GAME_COLUMNS, Star
from starforge.sinks.folder import FolderWarehouse
from tests.support import odd_tables
from tests.support.compare import (
    assert_published_columns,
    assert_rows,
    rows,
    source_rows,
)
from tests.support.odd_tables import build_zip
from tests.support.stops import get_parquet_mtimes, stopping

HEADER = ",".join(GAME_COLUMNS) + "\n"
VALID_FILES = {
    "games.csv": HEADER + "1,L1,2023,2024-01-01,1,2,0,0\n",
    "clubs.csv": "club_id,name,total_market_value,squad_size\n1,North,,25\n",
    "competitions.csv": "competition_id,name,country_name\n",
    "players.csv": "player_id,name,country_of_birth,country_of_citizenship\n7,Kim\n",
}
CORRUPT_PLAYERS_ZIP = build_zip(VALID_FILES.items(), zipfile.ZIP_STORED).replace(
    b"7,Kim", b"7,Kin"
)
EXPORTS = {
    "1 damaged": {"all.zip": CORRUPT_PLAYERS_ZIP, "games.csv": HEADER},
    "2 sound": {
        **VALID_FILES,
        "games/_late.csv": HEADER + "2,L1,2022,2024-01-01\n",
        "more.zip": build_zip(
            [("games.csv", HEADER + "3,L1,2022,2024-01-02\r"), ("a/games.csv", "")]
        ),
        **dict.fromkeys(
            ["old/games.csv", "games/old/x.csv", "old/x.zip", "games.CSV"], "stale"
        ),
    },
    "3 unfit": {
        **VALID_FILES,
        "games/a.csv": HEADER
        + f"1.0,L1,{'s' * 21},soon\nx,L1,23\nx,L1,23,0000-01-01\n,L1,23\n",
        "games/b.csv": b"game_id\n1\n\xe9",
        "games/c.csv": HEADER.replace("season", "Season") + "1\n",
    },
    "4 narrow": {**VALID_FILES, "clubs/a.csv": "name,club_id\nSouth,2\n"},
}
EXPECTED_ERRORS = [
    ("1 damaged", "star", None, None, "unreadable_archive", 1, "1 damaged/all.zip"),
    ("1 damaged", "natural", None, None, "unreadable_archive", 1, "1 damaged/all.zip"),
    ("1 damaged", "star", "clubs", None, "missing_source", 1, None),
    ("1 damaged", "star", "competitions", None, "missing_source", 1, None),
    ("1 damaged", "natural", "clubs", None, "missing_source", 1, None),
    ("1 damaged", "natural", "players", None, "missing_source", 1, None),
    *(
        ("3 unfit", model, "games", *error)
        for model in ("star", "natural")
        for error in [
            (None, "bad_encoding", 1, "3 unfit/games/b.csv"),
            ("season", "missing_column", 1, "3 unfit/games/c.csv"),
            ("date", "bad_value", 2, "0000-01-01"),
            ("game_id", "null_key", 1, None),
        ]
    ),
    ("3 unfit", "star", "games", "game_id", "bad_value", 2, "x"),
    ("3 unfit", "star", "games", "game_id", "repeated_key", 2, "1"),
    ("3 unfit", "natural", "games", "game_id", "repeated_key", 2, "x"),
    ("3 unfit", "natural", "games", "season", "too_long", 1, "s" * 21),
    ("3 unfit", "natural", "games", "date", "null_key", 2, None),
    (
        "4 narrow",
        "natural",
        "clubs",
        "squad_size",
        "missing_column",
        1,
        "4 narrow/clubs/a.csv",
    ),
    (
        "4 narrow",
        "natural",
        "clubs",
        "total_market_value",
        "missing_column",
        1,
        "4 narrow/clubs/a.csv",
    ),
]
# State after processing each export: the live export and the row counts in Star.TABLES order.
EXPECTED_STATE_BY_EXPORT = {
    "1 damaged": (None, (0, 0, 0, 0, 0)),
    "2 sound": ("2 sound", (3, 2, 2, 1, 0)),
    "3 unfit": ("2 sound", (3, 2, 2, 1, 0)),
    "4 narrow": ("4 narrow", (1, 1, 1, 2, 0)),
}
EXPECTED_LOG = [
    (name, spec.name, name == live_export, live_export, row_count)
    for name, (live_export, row_counts) in EXPECTED_STATE_BY_EXPORT.items()
    for spec, row_count in zip(Star.TABLES, row_counts)
]


def files(*export_names):
    for name in export_names:
        for path, content in EXPORTS[name].items():
            yield f"{name}/{path}", (
                content.encode() if isinstance(content, str) else content
            )


@pytest.fixture
def land(tmp_path):
    def write_exports(*export_names):
        for path, content in files(*export_names):
            (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "landing" / path).write_bytes(content)
        return str(tmp_path / "landing")

    return write_exports


@pytest.fixture
def landed_dir(tmp_path):
    landed_files = [
        *files(*EXPORTS),
        ("games.csv", b"beside the exports"),
        ("2 sound/../x.zip", b""),
    ]
    records = [
        {"file_path": path, "content": content} for path, content in landed_files
    ]
    return odd_tables.write(tmp_path, {"landed_exports": records})


def test_star_refresh_retains_latest_valid_export(spark, landed_dir):
    refresh_log_df = queries.scheduled_star_refresh(
        spark, landed_dir, "catalog:scheduled"
    )
    assert_published_columns("scheduled_star_refresh", refresh_log_df)
    assert_rows(refresh_log_df, EXPECTED_LOG)
    assert_rows(spark.table("scheduled.dim_club"), [(1, "North"), (2, "South")])


def test_reruns_skip_processed_exports_and_match_fresh_run(warehouse, land):
    with stopping(FolderWarehouse, "_replace_one", skip=1):
        scheduled.refresh_from_folder(
            land("1 damaged", "3 unfit", "4 narrow"), warehouse
        )
    refresh_log_df = scheduled.refresh_from_folder(land(), warehouse)
    assert (
        "date: bad_value"
        in refresh_log_df.filter("export_name = '3 unfit'").first().faults
    )

    assert_rows(
        scheduled.refresh_from_folder(land("2 sound"), warehouse).drop("faults"),
        EXPECTED_LOG,
    )
    assert rows(warehouse.read("fact_match")) == [(1, 0, 0, 1, 2, "L1", 1, 1)]
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert cli.main(["refresh", land(), warehouse.root]) == 0
    assert get_parquet_mtimes(warehouse.root) == mtimes_before
