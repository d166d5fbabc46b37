"""Pure Python reference implementations of the file and value rules, used to verify Spark jobs."""

import csv
import datetime
import io
import re
import zipfile
from fractions import Fraction

from starforge.functions.text import MISSING_TOKENS

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def split_csv(text):
    """Split CSV text into a header and records, each a list of fields."""
    stream = io.StringIO(text.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"), newline="")
    header, *records = [record for record in csv.reader(stream) if record] or [[]]
    return header, records


def records(text, required_columns=()):
    """Parse CSV text into dictionaries, with None for missing values.

    Returns an empty list if the header lacks a required column.
    """
    header, rows = split_csv(text)
    padded_rows = (
        row + [""] * len(header) for row in rows if set(required_columns) <= set(header)
    )
    return [
        {
            name: None if value in MISSING_TOKENS else value
            for name, value in zip(header, row)
        }
        for row in padded_rows
    ]


def read_csv_members(content):
    """Return the bytes of each top-level CSV member of a ZIP archive, keyed by name."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = (
            name for name in archive.namelist() if re.fullmatch(r"[^/]*\.csv", name)
        )
        return {name: archive.read(name) for name in names}


def parse_integer(text, bits=64):
    """Parse a string as an integer. Raises ValueError with the rejection reason if invalid."""
    if text is None:
        return None
    if not NUMBER_PATTERN.fullmatch(text):
        raise ValueError("not_a_number")
    value = Fraction(text)
    if value.denominator != 1:
        raise ValueError("fraction")
    if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        raise ValueError("overflow")
    return int(value)


def day(text):
    """Parse the ISO date prefix of a string. Raises ValueError if it is absent or invalid."""
    if text is None:
        return None
    if not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError("bad_date")
    return datetime.date.fromisoformat(text[:10])


def assign_surrogate_keys(values):
    """Map each distinct value to its surrogate key."""
    members = sorted(set(values) - {None})
    if all(
        isinstance(member, str) and NUMBER_PATTERN.fullmatch(member)
        for member in members
    ):
        members.sort(key=Fraction)
    return {
        member: key for key, member in enumerate(members + [None] * (None in values), 1)
    }


def star_matches(games):
    """Build star schema fact rows from raw game records, appending each row's date and season."""
    date_keys = assign_surrogate_keys([day(game["date"]) for game in games])
    season_keys = assign_surrogate_keys([game["season"] for game in games])
    integer_columns = (
        "game_id",
        "home_club_goals",
        "away_club_goals",
        "home_club_id",
        "away_club_id",
    )
    return [
        (
            *(parse_integer(game[name]) for name in integer_columns),
            game["competition_id"],
            date_keys[day(game["date"])],
            season_keys[game["season"]],
            day(game["date"]),
            game["season"],
        )
        for game in games
    ]


def build_natural_key_fact_row(game):
    """Build a natural-key fact row from a raw game record. Raises ValueError on invalid values."""
    ids = [
        game[name]
        for name in ("game_id", "competition_id", "home_club_id", "away_club_id")
    ]
    if any(len(value or "") > 50 for value in ids) or len(game["season"] or "") > 20:
        raise ValueError("too_long")
    home = parse_integer(game["home_club_goals"], 32)
    away = parse_integer(game["away_club_goals"], 32)
    has_winner = None not in (home, away) and home != away
    result = ("Home Win" if home > away else "Away Win") if has_winner else "Draw"
    return (ids[0], day(game["date"]), game["season"], *ids[1:], home, away, result)
