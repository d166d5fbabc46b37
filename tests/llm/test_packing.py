"""Test token pieces against the tokenizer, and packing against sequential best-fit decreasing."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from starforge.llm.packing import pack_best_fit, min_new_sequences
from starforge.llm.tokens import token_pieces, tokenizer_file
from starforge.operators import windows
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_rows, create_local_df


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_pieces_match_tokenizer_ids(spark, name, by_word):
    rows = make_edge_case_rows() + [
        (30, "a " * 255),
        (31, "a " * 256),
        (32, "x <|endoftext|> \0 it 's ΟΔΟΣ İ e ́ é a b \x85c"),
    ]
    pieces_df = token_pieces(
        documents(spark, rows), tokenizer_file(name), 256, 1, by_word
    )
    assert_rows(pieces_df, list(brute_force.pieces(rows, name, 256)))


@pytest.mark.parametrize(
    "lengths, sliced",
    [
        (
            [
                min(500, int(random.Random(n).lognormvariate(4.3, 1)) + 1)
                for n in range(1500)
            ],
            True,
        ),
        ([170] * 100 + [1] * 900 + [500] * 3, False),
        ([251] * 10 + [249] * 10, False),
    ],
    ids=["varied", "tied", "exact"],
)
def test_packs_all_pieces_within_one_percent_of_best_fit_decreasing(
    spark, monkeypatch, lengths, sliced
):
    if sliced:
        monkeypatch.setattr(windows, "SINGLE_TASK_ROWS", 800)
    pieces_df = create_local_df(
        spark, "doc_id bigint, length bigint", [(None, n) for n in lengths]
    )
    packed = pack_best_fit(pieces_df, 500).collect()
    assert sorted(row.length for row in packed) == sorted(lengths)
    baseline_count = brute_force.best_fit_decreasing(lengths, 500)
    assert (
        brute_force.validate_and_count_sequences(packed, 500) <= baseline_count * 1.01
    )


def test_lower_bound_accounts_for_tokens_and_available_slots():
    def histogram(*sizes):
        return np.bincount(sizes, minlength=11)

    assert min_new_sequences(histogram(0), histogram(4, 4, 4, 4, 4)) == 3
    assert min_new_sequences(histogram(3, 3, 3), histogram(4, 1)) == 1
    assert min_new_sequences(histogram(9), histogram(4, 4, 1)) == 0


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_columns = dict.fromkeys(
        ["number", "kind", "id", "size", "offset", "sequence_id"], lit("x")
    )
    pieces_df = create_local_df(spark, "length int", [(7,)]).withColumns(
        conflicting_columns
    )
    assert_rows(pack_best_fit(pieces_df), [(7, "x", "x", "x", "x", 0, 0)])
    assert pack_best_fit(pieces_df.limit(0)).count() == 0


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(
            create_local_df(spark, "length int", [(None,), (0,), (11,), (10,)]), 10
        )
