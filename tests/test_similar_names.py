"""Tests that fuzzy name matching finds every pair and shuffles names, not their split variants."""

import itertools
import random
import string

import pytest

from starforge.quality import players
from tests.support.compare import assert_rows, create_local_df, rows
from tests.support.work import measured

DDL = "player_id string, name string, country_of_citizenship string"


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("lot_limit", [players.ROWS_PER_TASK, 150, 0])
def test_finds_all_pairs_with_no_some_or_all_blocks_oversized(
    spark, monkeypatch, lot_limit
):
    monkeypatch.setattr(players, "ROWS_PER_TASK", lot_limit)
    names = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product("a😀", repeat=n)
    ]
    entries = [(name, "Northland") for name in names + names[::5]]
    entries += [(name, "Southland") for name in [*names[::7], "kim", "kim"]]
    player_rows = [(f"{n:03}", *entry) for n, entry in enumerate(entries)]
    expected = [
        (a, b, int(name_a != name_b))
        for (a, name_a, country_a), (b, name_b, country_b) in itertools.combinations(
            player_rows, 2
        )
        if country_a == country_b
        and (name_a == name_b or is_one_edit_apart(name_a, name_b))
    ]
    assert_rows(
        players.find_similar_player_names(create_local_df(spark, DDL, player_rows)),
        expected,
    )


def test_excludes_players_with_missing_fields_or_conflicting_ids(spark):
    # Synthetic player records.
    invalid = [
        (None, "Kim", "N"),
        ("3", "Kim", "N"),
        ("3", "Kit", "N"),
        ("4", None, "N"),
    ]
    invalid += [
        ("5", "", "N"),
        ("6", " \u3000", "N"),
        ("7", "Kim", None),
        ("8", "Kim", None),
    ]
    valid = [("1", "Kim", "N"), ("1", "Kim", "N"), ("2", " KIM ", "N"), ("9", "K", "N")]
    assert_rows(
        players.find_similar_player_names(create_local_df(spark, DDL, invalid + valid)),
        [("1", "2", 0)],
    )
    assert not rows(
        players.find_similar_player_names(create_local_df(spark, DDL, invalid))
    )


def test_split_variants_are_not_shuffled_when_all_name_halves_are_shared(spark):
    # Synthetic names: the Cartesian product of first and last names.
    random_choices = random.Random(0).choices
    words = ["".join(random_choices(string.ascii_lowercase, k=10)) for _ in range(100)]
    names = [" ".join(pair) for pair in itertools.product(words, repeat=2)]
    players_df = create_local_df(
        spark, DDL, [(str(n), name, "Northland") for n, name in enumerate(names)]
    )
    with measured(spark) as metrics:
        assert not rows(players.find_similar_player_names(players_df))
    assert metrics.bytes_moved < 15 * sum(map(len, names))
