"""Test data factories for games and game updates."""

import datetime

from starforge.schemas import GAME_UPDATES_DDL, StarSource
from tests.support.compare import create_local_df
from tests.support.odd_tables import START_TIME

GAMES_DDL = StarSource.GAMES.ddl.replace("date date", "date string")


def game(game_id, home=1, away=2, goals=(1, 0), season="2023", date="2024-01-01"):
    """Build a row with the eight game columns."""
    return (game_id, "L1", season, date, home, away, *goals)


def update(delivery_id, game_row, minute=0, delay=1):
    """Build an update sent `minute` minutes after START_TIME and received `delay` minutes later."""
    sent_at = START_TIME + datetime.timedelta(minutes=minute or 0)
    received_at = sent_at + datetime.timedelta(minutes=delay)
    return (delivery_id, *game_row, None if minute is None else sent_at, received_at)


def games(spark, *values):
    """Create a DataFrame of games."""
    return create_local_df(spark, GAMES_DDL, values)


def updates(spark, *values):
    """Create a DataFrame of game updates."""
    return create_local_df(spark, GAME_UPDATES_DDL, values)
