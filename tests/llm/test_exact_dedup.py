"""Tests for exact deduplication, with and without hot keys, against a Python reference."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from starforge.llm.exact_dedup import (
    drop_exact_duplicates,
    find_hot_digests,
    mark_exact_duplicates,
)
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_rows, create_local_df

ROWS = [
    *make_edge_case_rows(),
    (0, "Hot"),
    *((n, "hot" if n % 3 else f"t {n % 50}") for n in range(100, 400)),
]


def groups():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    return {
        text: (max(set(ids) - {None}, default=None), len(ids))
        for text, ids in ids_by_text.items()
    }


@pytest.mark.parametrize("heavy_share", [1e-4, 0.2, 1.0])
def test_result_is_independent_of_hot_key_threshold(spark, heavy_share):
    expected = []
    for doc_id, text in ROWS:
        keep_id, group_size = groups()[text or ""]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, keep_id, group_size, doc_id == keep_id, digest))
    assert_rows(mark_exact_duplicates(documents(spark, ROWS), heavy_share), expected)


def test_only_verified_hot_keys_are_broadcast(spark):
    rows = [(n, "hot" if n % 3 == 0 else str(n // 3)) for n in range(900)]
    digests_df = create_local_df(
        spark, "doc_id bigint, text_sha256 string", rows
    ).repartition(4)
    assert_rows(find_hot_digests(digests_df, len(rows), 0.1), [("hot", 897, 300)])


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    conflicting_columns = dict.fromkeys(
        ["digest", "keep_id", "SIZE", "place"], lit("x")
    )
    deduped_df = drop_exact_duplicates(
        documents(spark, ROWS).withColumns(conflicting_columns), 0.2
    )
    assert_rows(
        deduped_df,
        [(keep_id, text, *"xxxx") for text, (keep_id, _) in groups().items()],
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(documents(spark, [])).count() == 0
