"""Test suffix sorting and substring deduplication against brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starforge.llm.anchors import AnchorFinder
from starforge.llm.arrays import counts_to_offsets
from starforge.llm.repeats import remove_repeated_substrings
from starforge.llm.suffix_array import (
    COVER,
    PERIOD,
    SuffixSorter,
    find_later_occurrences,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, prose

repetitive_bytes = st.lists(
    st.tuples(
        st.sampled_from([b"\0", b"a", b"ab", b"\xff\0", b"abc" * 30]),
        st.integers(1, 150),
    ),
    min_size=1,
    max_size=5,
).map(lambda parts: b"".join(unit * n for unit, n in parts)[:1500])


def assert_matches_brute_force(spark, rows, **options):
    expected = brute_force.remove_repeated_spans(rows, options.get("min_bytes", 100))
    result = remove_repeated_substrings(documents(spark, rows), **options).collect()
    assert len(result) == len(rows)
    for row in result:
        actual = [tuple(span) for span in row.removed], bytes(row.remainder)
        assert actual == expected[row.doc_id, row.text or ""], row.doc_id


def test_difference_cover_generates_all_residues():
    assert set(np.subtract.outer(COVER, COVER).ravel() % PERIOD) == set(range(PERIOD))


@settings(deadline=None, max_examples=40)
@given(repetitive_bytes, st.integers(20, 400))
def test_concatenated_buckets_match_suffix_array(text, bucket_size):
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size
    )
    assert [*np.concatenate(list(buckets))] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_bucket_size_is_bounded_for_identical_prefixes():
    text = np.zeros(50_000, np.uint8)
    assert max(map(len, SuffixSorter(text).buckets(np.arange(len(text)), 1000))) < 4000


@settings(deadline=None, max_examples=40)
@given(repetitive_bytes, st.integers(1, 100))
def test_finds_duplicate_substrings_across_buckets(text, length):
    length = min(length, len(text))
    starts = np.arange(len(text) - length + 1)
    duplicate_starts = np.concatenate(
        [*find_later_occurrences(np.frombuffer(text, np.uint8), starts, length, 50)]
    )
    assert sorted(duplicate_starts) == [
        i for i in starts if text.find(text[i : i + length]) < i
    ]


@pytest.mark.parametrize("gram", [1, 7, 20])
def test_each_window_has_one_content_defined_anchor(gram):
    texts = [
        text.encode() for text in ("", prose(1, 9000), "short", "ab" * 3000, "x" * 20)
    ]
    texts.append(prose(1, 500).encode())
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = counts_to_offsets(list(map(len, texts)))
    anchors, positions = {}, []
    for runs in AnchorFinder(20, gram, 0).runs(data, offsets):
        for row, offset, n_windows, anchor, may_repeat in zip(*runs):
            windows = [
                texts[row][start : start + 20]
                for start in range(offset, offset + n_windows)
            ]
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            assert may_repeat or len(set(windows)) == n_windows
            positions += [(row, start) for start in range(offset, offset + n_windows)]
    assert positions == [
        (row, start)
        for row, text in enumerate(texts)
        for start in range(len(text) - 19)
    ]


def test_edge_cases_and_injected_duplicates_match_brute_force(spark):
    passage = prose(100, 80)
    boundary_text = prose(101, 40).encode("ascii", "ignore").decode()
    injected_rows = [
        (20, prose(20, 50) + passage + prose(21, 30) + passage),
        (19, "é" + passage),
        (21, "<" + boundary_text[:99] + ">"),
        (22, "[" + boundary_text[:100] + "]"),
        (23, "(" + boundary_text[:100]),
        (24, boundary_text[100:150]),
        (25, boundary_text[50:150]),
    ]
    assert_matches_brute_force(spark, make_edge_case_rows() + injected_rows)


def test_skewed_anchors_are_split_without_missing_duplicates(spark):
    rng = random.Random(0)
    line = "one very common line"
    rows = [
        (n, prose(n % 40, 4) + line + "".join(rng.choices("ab", k=30)))
        for n in range(90)
    ]
    assert_matches_brute_force(spark, rows, min_bytes=24, lot_bytes=600)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_columns = dict.fromkeys(
        ["doc", "start", "bytes", "spans", "text_hash", "removed"], lit("x")
    )
    docs_df = documents(spark, [(1, "a" * 150)]).withColumns(conflicting_columns)
    (row,) = remove_repeated_substrings(docs_df).collect()
    assert (row.doc, row.start, row.bytes, row.spans, row.text_hash) == ("x",) * 5
    assert (row.removed, row.remainder) == ([(1, 150)], b"a")
    assert remove_repeated_substrings(docs_df.limit(0)).count() == 0
