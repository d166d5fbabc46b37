"""Exact fast paths for tokenizers that lowercase text and encode each run of letters separately.

These tokenizers spend more time normalizing and pre-tokenizing a word than merging its bytes,
and they produce the same token ids for a word regardless of trailing punctuation.
"""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from starforge.llm.arrays import from_buffer

Encoder = Callable[[list[str]], pa.Array]

# Latin, Greek and Cyrillic letters that are unchanged by NFC and lowercase to a single letter.
PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-įı-ſΑ-ΡΣ-ώЀ-џ]"
_ASCII_SIGN_OR_DIGIT = r"[!-@\[-`{-~]"

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def supports_fast_path(tokenizer_json: str) -> bool:
    """Return whether a tokenizer's JSON matches the config for which the fast paths are exact."""
    config = json.loads(tokenizer_json)
    return (
        config.get("normalizer") == {"type": "Sequence", "normalizers": _NORMALIZERS}
        and config.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        and config["model"].get("end_of_word_suffix") == "</w>"
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def detach_punctuation(texts: pa.Array) -> pa.Array:
    """Add a space between a plain letter and a following symbol or digit. No token spans both."""
    return pc.replace_substring_regex(
        texts, f"({PLAIN_LETTER})({_ASCII_SIGN_OR_DIGIT})", r"\1 \2"
    )


def build_model_encoder(tokenizer: Tokenizer, in_full: Encoder) -> Encoder:
    """Build a model-only encoder for lowercase plain words, splitting ids at end-of-word tokens.

    The whole batch falls back to `in_full` if any word has no end-of-word token in the vocabulary.
    """
    model_tokenizer = Tokenizer(tokenizer.model)
    byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
    model_tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
    vocabulary = model_tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_word_end[
        [token_id for token, token_id in vocabulary.items() if token.endswith("</w>")]
    ] = True

    def encode(words: list[str]) -> pa.Array:
        ids = np.array(
            model_tokenizer.encode_batch_fast([" ".join(words)])[0].ids, "<u4"
        )
        ends = np.flatnonzero(is_word_end[ids]) + 1
        return (
            from_buffer(ids, np.append(0, ends))
            if len(ends) == len(words)
            else in_full(words)
        )

    return encode


def encode_by_kind(by_model: Encoder, in_full: Encoder, words: list[str]) -> pa.Array:
    """Encode words of only plain letters with `by_model` and the rest with `in_full`, in order."""
    word_array = pa.array(words, pa.large_string())
    is_plain = np.asarray(pc.match_substring_regex(word_array, f"^{PLAIN_LETTER}+$"))
    plain_words = pc.utf8_lower(word_array.filter(is_plain))
    other_words = word_array.filter(~is_plain)
    encoded = [
        by_model(np.asarray(plain_words).tolist()),
        in_full(np.asarray(other_words).tolist()),
    ]
    indices = (
        np.where(is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain))
        - 1
    )
    return pa.concat_arrays(encoded).take(indices)
