"""Test SimHash fingerprints and connected components against an all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import lit

from starforge.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    plan_segments,
    find_spanning_edges,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support.compare import assert_rows, create_local_df


def make_near_duplicates(first_id, count):
    """Yield a chain of near-duplicate documents, each differing from the previous by one word."""
    words = prose(first_id, 900).split()
    rng = random.Random(first_id)
    for doc_id in range(first_id, first_id + count):
        words[rng.randrange(len(words))] = str(doc_id)
        yield doc_id, " ".join(words)


def test_groups_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicates(100, 30),
        *enumerate(["ONE", "É", "é", "a b c d"], 20),
    ]
    expected = brute_force.group_by_simhash(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10
    assert_rows(near_duplicate_groups(documents(spark, rows)), expected)


@pytest.mark.parametrize("max_distance", range(65))
def test_segments_cover_all_pairs_within_max_distance(max_distance):
    assert (
        sum(segment.radius + 1 for segment in plan_segments(max_distance))
        > max_distance
    )


@pytest.mark.parametrize("max_distance, lot_size", [(4, 512), (4, 6), (0, 6), (7, 20)])
def test_edges_span_same_components_regardless_of_bucket_splits(
    spark, max_distance, lot_size
):
    rng, values = random.Random(max_distance), set()
    for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]:
        for _ in range(120 if center == 0 else 3):
            flipped = center ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
            values.add(flipped - 2**64 * (flipped >= 2**63))
    fingerprints_df = create_local_df(
        spark, "fingerprint bigint", [(value,) for value in values]
    )
    components = {value: {value} for value in values}
    for src, dst in find_spanning_edges(
        fingerprints_df, max_distance, lot_size
    ).collect():
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    assert components == brute_force.find_connected_components(values, max_distance)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a, b, c = (prose(seed, 60) for seed in range(3))
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (9, a + " "),
        (5, b),
        *[(None, c)] * 2,
        (3, None),
        (2, ""),
    ]
    conflicting_columns = dict.fromkeys(
        ["identity", "fingerprint", "first", "place"], lit("x")
    )
    deduped_df = drop_near_duplicates(
        documents(spark, rows).withColumns(conflicting_columns)
    )
    assert_rows(
        deduped_df, [(*row, *"xxxx") for row in [(5, a), (5, b), (None, c), (2, "")]]
    )


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
