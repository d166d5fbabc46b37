"""Tests for both quality operators and their text statistics, monotonic boosted trees and CRF."""

import itertools
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from starforge.llm.boosting import fit_forest
from starforge.llm.crf import forward_backward
from starforge.llm.labels import is_held_out, labelled_sample
from starforge.llm.quality_classifier import (
    fit_line_model,
    filter_by_quality_score,
    score_quality,
)
from starforge.llm.quality_rules import apply_quality_rules, fit_quality_rules
from starforge.llm.text_stats import count_lines
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    junk,
    make_labelled_documents,
    make_edge_case_rows,
    prose,
)
from tests.support.compare import assert_rows, create_local_df

HOLDOUT_ROWS = [(n, (prose if n % 2 else junk)(n, 120)) for n in range(1000, 1060)]
STATISTICS_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


@pytest.fixture(scope="module")
def line_model(spark):
    return fit_line_model(*make_labelled_documents(spark))


@settings(deadline=None)
@given(st.lists(st.text("ab#😀 \n\r\xa0", max_size=60), min_size=1, max_size=5))
def test_text_statistics_match_brute_force(texts):
    line_stats = count_lines(texts)
    stat_names = ["words", "word_chars", "symbols", "duplicate", "repeat_words"]
    totals = zip(*(line_stats.per_text(line_stats.counts[name]) for name in stat_names))
    assert list(totals) == [
        brute_force.compute_text_statistics(text)[:5] for text in texts
    ]


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    signal = (
        features[:, 0]
        + np.sin(12 * features[:, 0]) / 4
        - features[:, 1]
        + (abs(features[:, 2] - 0.5) < 0.2)
    )
    labels = (signal > 0.3).astype(float)
    unconstrained = fit_forest(features, labels)
    constrained = fit_forest(features, labels, [1, -1, 0])
    assert np.mean((constrained.probability(features) > 0.5) == labels) > 0.85

    def compute_deltas(forest, feature_index):
        grid = np.repeat(features[:200], 50, axis=0)
        grid[:, feature_index] = np.tile(np.linspace(0, 1, 50), 200)
        return np.diff(forest.log_odds(grid).reshape(200, 50))

    assert compute_deltas(unconstrained, 0).min() < -0.1
    assert (
        compute_deltas(constrained, 0).min() >= -1e-9
        and compute_deltas(constrained, 1).max() <= 1e-9
    )


def test_forward_backward_matches_sum_over_all_labellings():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 7, 10])
    log_odds = 3 * rng.normal(size=10)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(itertools.product([0, 1], repeat=10)))
    transition_ids = np.delete(
        2 * labellings[:, :-1] + labellings[:, 1:], offsets[1:-1] - 1, axis=1
    )
    weights = np.exp(
        labellings @ log_odds + transitions.ravel()[transition_ids].sum(axis=1)
    )
    posterior = forward_backward(log_odds, transitions, offsets)
    assert posterior.log_partition == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals == pytest.approx(weights @ labellings / weights.sum())
    expected = [
        weights @ (transition_ids == i).sum(axis=1) / weights.sum() for i in range(4)
    ]
    assert posterior.transitions.ravel() == pytest.approx(expected)


def test_rules_report_exact_counts_and_keep_only_clean_prose(spark):
    rows = make_edge_case_rows() + HOLDOUT_ROWS
    conflicting_columns = dict.fromkeys(["fields", "kept", "score"], lit("x"))
    docs_df = documents(spark, rows).withColumns(conflicting_columns)
    results = apply_quality_rules(
        docs_df, fit_quality_rules(*make_labelled_documents(spark))
    ).collect()
    expected = [
        (doc_id, *brute_force.compute_text_statistics(text), "x")
        for doc_id, text in rows
    ]
    assert_rows(
        [
            (r.doc_id, *(r[name] for name in STATISTICS_COLUMNS), r.fields)
            for r in results
        ],
        expected,
    )
    assert not any(row.kept and row.base_failed for row in results)
    assert all(
        row.kept == (row.doc_id % 2 == 1) for row in results if row[:2] in HOLDOUT_ROWS
    )


def test_classifier_separates_held_out_prose_from_junk(spark, line_model):
    docs_df = documents(spark, [*HOLDOUT_ROWS, (1, None), (3, "")]).withColumn(
        "score", lit("x")
    )
    assert_rows(
        filter_by_quality_score(docs_df, line_model),
        [(*row, "x") for row in HOLDOUT_ROWS[1::2]],
    )


def test_lines_are_scored_individually_and_weighted_by_length(spark, line_model):
    lines = [prose(1, 60).replace("\n", " "), junk(1, 90), junk(3, 10), prose(2, 12)]
    rows = [*make_edge_case_rows(), (0, "\n".join(lines)), (20, "A line.\n" * 50_000)]
    scored = score_quality(documents(spark, rows), line_model).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    (mixed_doc,) = (row for row in scored if row.doc_id == 0)
    assert np.round(mixed_doc.line_scores).tolist() == [1, 0, 0, 1]
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert mixed_doc.score == pytest.approx(
        np.average(mixed_doc.line_scores, weights=lengths)
    )


def test_models_trained_on_empty_data_return_neutral_scores(spark):
    docs_df, labels_df = (df.limit(0) for df in make_labelled_documents(spark, 4))
    rules = fit_quality_rules(docs_df, labels_df)
    classifier = fit_line_model(docs_df, labels_df)
    assert (
        apply_quality_rules(docs_df, rules).collect()
        == score_quality(docs_df, classifier).collect()
        == []
    )
    single_doc_df = documents(spark, HOLDOUT_ROWS[1:2])
    assert_rows(
        apply_quality_rules(single_doc_df, rules).select("score", "kept"), [(0.5, True)]
    )
    assert_rows(score_quality(single_doc_df, classifier).select("score"), [(0.5,)])


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [(n, str(n)) for n in range(8)] + [(None, "none")])
    label_rows = [(0, 1), (0, 0), (1, None), (2, 7), (None, 1), (3, 1), (4, 1), (99, 1)]
    labels_df = create_local_df(spark, "doc_id bigint, quality int", label_rows)
    assert_rows(
        labelled_sample(docs_df, labels_df, 9).drop("draw"),
        [("0", 0), ("3", 1), ("4", 1)],
    )
    assert labelled_sample(docs_df, labels_df, 2).count() == 2
    held_out = [(n,) for n in range(8) if zlib.crc32(str(n).encode()) % 5 == 0]
    assert_rows(docs_df.filter(is_held_out()).select("doc_id"), held_out)
