"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import random

import pytest
import tiktoken
from pyspark.sql.functions import lit

from starforge.llm import bpe
from starforge.llm.queries import BYTE_RANKS
from starforge.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.compare import assert_rows, create_local_df


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(tokenizer_file(BYTE_RANKS))


def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary):
    rng = random.Random(0)
    texts = [
        " " * 3001 + "a\n\n\n" + "=" * 999,
        "the" * 700 + "ab" * 701,
        "".join(rng.choices("acgt", k=5000)),
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ的是不", k=5000)),
        "".join(rng.choices("a 1'sé\t\n\r\x1c\x85\xa0 ½😀́.", k=20_000)),
        "<|endoftext|> I'LL don't",
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 30))
    result = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == brute_force.byte_encoding(BYTE_RANKS).encode_ordinary(
            row.text or ""
        )
        assert row.decoded == (row.text or "").encode()


def test_encode_handles_non_monotonic_ranks_and_unreachable_tokens(spark, tmp_path):
    tokens = [bytes([byte]) for byte in range(256)] + [b"aba", b"abab", b"ab", b"xyz"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    path = tmp_path / "odd.tiktoken"
    path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(t), r) for t, r in ranks.items())
    )
    reference_encoding = tiktoken.Encoding(
        "odd", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs_df = documents(spark, [(1, "ab" * 100), (2, "xyz"), (3, "xyzxyz")])
    for row in bpe.encode(docs_df, bpe.read_vocabulary(path)).collect():
        assert row.ids == reference_encoding.encode_ordinary(row.text)


def test_decode_skips_null_and_invalid_token_ids(spark, vocabulary):
    ids_df = create_local_df(
        spark, "ids array<bigint>", [(None,), ([],), ([None, 64, -1, 10**6, 65],)]
    )
    assert_rows(
        bpe.decode(ids_df, vocabulary).select("decoded"), [(b"",), (b"",), (b"ab",)]
    )


def test_overwrites_conflicting_columns_and_handles_empty_input(spark, vocabulary):
    docs_df = documents(spark, [(1, "a")]).withColumns(
        dict.fromkeys(["ids", "decoded"], lit("x"))
    )
    assert bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary).collect() == [
        (1, "a", [64], b"a")
    ]
    assert (
        bpe.decode(bpe.encode(docs_df.limit(0), vocabulary), vocabulary).collect() == []
    )
