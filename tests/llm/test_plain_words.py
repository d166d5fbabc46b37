"""Test that the plain-word fast paths match the tokenizer's IDs and avoid redundant work."""

import json
import random
import re
import string

import pyarrow as pa
import pytest

from starforge.llm import tokens
from starforge.llm.plain_words import PLAIN_LETTER, encode_by_kind
from starforge.llm.tokens import WordCache, token_pieces, tokenizer_file
from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support.compare import assert_rows

WORD_BPE = "word_bpe_49k.json"
LETTERS = re.findall(PLAIN_LETTER, "".join(map(chr, range(0x800))))


def assert_token_ids_match_brute_force(spark, texts):
    rows = list(enumerate(texts))
    docs_df = documents(spark, rows).coalesce(1)
    pieces_df = token_pieces(docs_df, tokenizer_file(WORD_BPE), 256, 1, by_word=True)
    assert_rows(pieces_df, list(brute_force.pieces(rows, WORD_BPE, 256)))


def test_word_is_encoded_once_regardless_of_trailing_punctuation(spark, monkeypatch):
    n_encoded = spark.sparkContext.accumulator(0)

    def make_counting_cache(encode):
        def count_and_encode(words):
            n_encoded.add(len(words))
            return encode(words)

        return WordCache(count_and_encode)

    monkeypatch.setattr(tokens, "WordCache", make_counting_cache)
    words = ["goal", "Keeper", "café", "Fuß", "мяч", "γκολ"]
    suffixes = [",", ".", "?!", "'s", "7"]
    assert_token_ids_match_brute_force(
        spark, [word + suffix for word in words for suffix in suffixes]
    )
    assert n_encoded.value == len(words) + len(suffixes)


def test_only_non_plain_words_use_full_tokenizer():
    def make_stub_encoder(label):
        return lambda words: pa.array(
            [f"{label} {word}" for word in words], pa.string()
        )

    encoded = encode_by_kind(
        make_stub_encoder("model"),
        make_stub_encoder("full"),
        ["(a", "Été", "", "İz", "b"],
    )
    assert encoded.to_pylist() == [
        "full (a",
        "model été",
        "full ",
        "full İz",
        "model b",
    ]


def test_ids_match_for_plain_letters_followed_by_letters_punctuation_or_digits(spark):
    suffixes = [*LETTERS, *string.punctuation, *string.digits]
    assert_token_ids_match_brute_force(
        spark, [" ".join(letter + suffix for suffix in suffixes) for letter in LETTERS]
    )


def test_ids_match_for_combining_marks_contractions_and_unicode_whitespace(spark):
    # The garbled texts are synthetic test data.
    fragments = [
        *"aJIsSéÉßẞİıΣςЙ×÷中٣½7'<=.,- \t\n\0\x1c\x85\xa0\u2003\u212a\u0301\u0307\u030c\u0338"
    ]
    fragments += ["'S", "'re", "'ll", "the", "</w>", "<|endoftext|>", "🙂"]
    rng = random.Random(1)
    assert_token_ids_match_brute_force(
        spark, ["".join(rng.choices(fragments, k=n % 40)) for n in range(5000)]
    )


@pytest.mark.parametrize("texts", [["only plain words"], ["... 12"], [""]])
def test_ids_match_for_all_plain_all_non_plain_and_empty_text(spark, texts):
    assert_token_ids_match_brute_force(spark, texts)


@pytest.mark.parametrize(
    "change", ["cased", "split at spaces", "added token", "lost word end"]
)
def test_ids_match_for_modified_tokenizer_configs(spark, tmp_path, monkeypatch, change):
    config = json.loads(tokenizer_file(WORD_BPE).read_text(encoding="utf-8"))
    if change == "cased":
        config["normalizer"]["normalizers"].pop()
    elif change == "split at spaces":
        config["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
    elif change == "added token":
        added_token = {"id": 49408, "content": "c++", "special": False}
        config["added_tokens"].append(config["added_tokens"][0] | added_token)
    else:
        config["model"]["merges"] = []
        del config["model"]["vocab"]["e</w>"]
    (tmp_path / WORD_BPE).write_text(json.dumps(config), encoding="utf-8")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert_token_ids_match_brute_force(spark, ["The code, in c++, isn't Fine."])
