"""Synthetic league data, large enough to test how jobs scale."""

import itertools
import random

from starforge.schemas import GAME_COLUMNS
from tests.support import odd_tables

CLUBS_PER_LEAGUE = 20
FRIENDLIES_PER_LEAGUE = 40


def write_leagues(data_dir, n_leagues):
    """Write a dataset with one full season per league, plus friendlies between random clubs."""
    rng = random.Random(3)
    clubs = range(n_leagues * CLUBS_PER_LEAGUE)
    fixtures = [
        (f"L{league}", *pair)
        for league in range(n_leagues)
        for pair in itertools.permutations(clubs[league::n_leagues], 2)
    ]
    fixtures += [
        (None, *rng.sample(clubs, 2)) for _ in range(n_leagues * FRIENDLIES_PER_LEAGUE)
    ]

    def make_game(game_id, competition, home, away):
        date = f"2024-01-{rng.randint(1, 31):02}"
        goals = rng.choices(range(4), k=2)
        return dict(
            zip(GAME_COLUMNS, (game_id, competition, "2023", date, home, away, *goals))
        )

    games = [make_game(game_id, *fixture) for game_id, fixture in enumerate(fixtures)]
    return odd_tables.write(data_dir, {"games": games})
