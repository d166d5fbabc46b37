"""Per-line statistics for a batch of texts, used as features by the quality models.

Lines are split on LF and words on ASCII whitespace. Duplicates are detected within each text by
exact comparison of words and lines, never by hashes alone.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starforge.llm.arrays import from_buffer, counts_to_offsets

CHUNK_BYTES = 2**19
REPEAT_WINDOW = 3

# Character classes to count, defined by explicit characters or by Unicode category.
_KIND_MEMBERS = {
    "spaces": " \t\n\v\f\r",
    "symbols": "#*$%&|<>",
    "stops": ".?。？",
    "exclamations": "!！",
    "commas": ",;:、，",
}
_KIND_OF_CATEGORY = {"Lu": "capitals", "Nd": "digits"} | dict.fromkeys(
    ("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), "letters"
)
KINDS = (*_KIND_MEMBERS, "capitals", "letters", "digits", "others")


def _kind_table() -> np.ndarray:
    categories = (unicodedata.category(chr(code_point)) for code_point in range(2**16))
    kinds = [
        KINDS.index(_KIND_OF_CATEGORY.get(category, "others"))
        for category in categories
    ]
    table = np.array(kinds, np.uint8)
    for kind, chars in _KIND_MEMBERS.items():
        table[[ord(char) for char in chars]] = KINDS.index(kind)
    return table


_KIND_TABLE = _kind_table()


class LineCounts(NamedTuple):
    """Per-line counts keyed by metric name. Text i spans lines `offsets[i]:offsets[i + 1]`.

    Every text, even an empty one, has at least one line.
    """

    counts: dict[str, np.ndarray]
    offsets: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def count_lines(texts: list[str]) -> LineCounts:
    """Compute per-line character counts for each class in `KINDS`, plus these metrics:

    - `words`, `word_chars` (characters in words) and `short_words` (at most three characters);
    - `echo_words` (equal to the previous word) and `new_words` (first occurrence in the text);
    - `repeat_words` (part of a trigram that occurs more than once in the text);
    - 0/1 flags: `filled` (has a word), `duplicate` (non-blank and equal to an earlier line),
      `capitalised` (starts with a capital) and `finished` (ends with a period or question mark).
    """
    code_points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    kinds = _KIND_TABLE.take(code_points, mode="clip")
    line_bounds = np.concatenate([[0], np.flatnonzero(code_points == ord("\n")) + 1])
    n_lines = len(line_bounds) - 1
    offsets = np.searchsorted(
        line_bounds, counts_to_offsets([len(text) + 1 for text in texts])
    )
    line_text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    bin_ids = np.repeat(np.arange(n_lines) * len(KINDS), np.diff(line_bounds))
    bin_ids += kinds
    kind_counts = np.bincount(bin_ids, minlength=n_lines * len(KINDS)).reshape(
        n_lines, -1
    )
    counts = dict(zip(KINDS, kind_counts.T))

    in_word = kinds != KINDS.index("spaces")
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    word_bounds = np.searchsorted(starts, line_bounds)
    counts["words"] = np.diff(word_bounds)
    word_text_ids = np.repeat(line_text_ids, counts["words"])
    word_codes = _factorize_within_group(
        word_text_ids,
        from_buffer(code_points[in_word], counts_to_offsets(ends - starts)),
    )
    word_stats = {
        "word_chars": ends - starts,
        "short_words": ends - starts <= 3,
        "echo_words": np.diff(word_codes, prepend=-1) == 0,
        "new_words": _is_first_occurrence(word_codes),
        "repeat_words": _in_repeated_window(word_codes),
    }
    counts |= {
        name: np.diff(counts_to_offsets(values)[word_bounds])
        for name, values in word_stats.items()
    }

    has_words = counts["filled"] = counts["words"] > 0
    line_codes = _factorize_within_group(
        line_text_ids, from_buffer(code_points, line_bounds)
    )
    counts["duplicate"] = has_words & ~_is_first_occurrence(line_codes)
    first_kind, last_kind = np.zeros((2, n_lines), np.uint8)
    first_kind[has_words] = kinds[starts[word_bounds[:-1][has_words]]]
    last_kind[has_words] = kinds[ends[word_bounds[1:][has_words] - 1] - 1]
    counts["capitalised"] = first_kind == KINDS.index("capitals")
    counts["finished"] = last_kind == KINDS.index("stops")
    return LineCounts(counts, offsets)


def counts_to_ratios(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Normalize line or text counts by the number of word characters, words or non-blank lines."""
    metrics_by_denominator = {
        "word_chars": KINDS[1:],
        "words": ("short_words", "echo_words", "new_words", "repeat_words"),
        "filled": ("duplicate", "capitalised", "finished"),
    }
    return {
        name: counts[name] / np.maximum(counts[denominator], 1)
        for denominator, names in metrics_by_denominator.items()
        for name in names
    }


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as integer codes, numbered from 0 in order of first appearance."""
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _factorize_within_group(group_ids: np.ndarray, values: pa.Array) -> np.ndarray:
    return _factorize(group_ids * len(values) + _factorize(values))


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Flag words in repeated n-grams, extending one word at a time and pruning unique n-grams.

    Word codes are never shared between texts, so an n-gram that spans two texts cannot repeat.
    """
    starts = np.arange(max(len(word_codes) - REPEAT_WINDOW + 1, 0))
    ngrams = word_codes[starts]
    for length in range(1, REPEAT_WINDOW + 1):
        is_repeated = np.bincount(ngrams)[ngrams] > 1
        starts = starts[is_repeated]
        ngrams = ngrams[is_repeated]
        if length < REPEAT_WINDOW:
            ngrams = _factorize(ngrams * len(word_codes) + word_codes[starts + length])
    mask = np.zeros(len(word_codes), bool)
    for offset in range(REPEAT_WINDOW):
        mask[starts + offset] = True
    return mask
