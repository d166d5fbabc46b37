"""Find and redact credentials.

Matches of three patterns are always reported: `assign`, `access` and `hex`. The scanner also parses
assignments, propagates constants between variables, and scores each literal by the most sensitive
variable name it reaches. This detects `literal` secrets that the patterns miss, such as a string
stored in a non-sensitive variable and later assigned to a password.

Each row is scanned independently in linear time, so ids, duplicate rows and other columns do not
affect the result. Null or empty text has no secrets. Empty input returns no rows.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from starforge.llm.arrays import text_chunks
from starforge.llm.assignments import ASSIGNMENT_HINT, Token, parse_assignments
from starforge.llm.documents import valid_utf8_text

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal")
MIN_SCORE = 0.5
CHUNK_BYTES = 4 * 2**20

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Any text with a secret matches one of these patterns, and Arrow can check them in native code.
_PREFILTER_PATTERN = "|".join(
    pattern.pattern for pattern in (ASSIGNMENT_HINT, _ACCESS, _HEX)
)

# Confidence that a variable holds a credential, based on the suffix of its name in snake_case.
_SENSITIVE_NAMES = (
    (
        re.compile(r"(pass_?(word|wd|phrase)|secret|credential)s?(_value|_key_base)?$"),
        1.0,
    ),
    (
        re.compile(
            r"(api|access|secret|private|signing|encryption|master|auth|account)_?key$"
        ),
        1.0,
    ),
    (re.compile(r"token$|(^|_)(pwd|pass|pw|psk)$"), 0.9),
    (
        re.compile(
            r"(^|_)(password|passwd|secret|token|api_?key)_|(^|_)(auth|authorization)$"
        ),
        0.7,
    ),
    (re.compile(r"(^|_)(key|salt|bearer|cookie|signature)$"), 0.55),
)
# Name suffixes that indicate metadata about a credential rather than its value.
_DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env error expiry field file format header hint id label len length message "
    "name path pattern policy prompt regex size timeout ttl type uri url".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(.)\1*|[<\[{].*[>\]}]|\$\{.*\}|\$[a-z_]+|%\(?\w+\)?[s%]?"
    r"|(your|my|example|dummy)[\s_-][a-z\s_-]*"
    r"|change_?me|placeholder|redacted|required|undefined|password|secret|string|bearer\s*",
    re.IGNORECASE,
)
_PLAIN_WORDS = re.compile(r"(?:[^\W\d]|[.!*-])+")
_CHARACTER_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    lambda char: not char.isalnum(),
)
_MIN_LITERAL_CHARS = 4
# Entropy in bits at which a literal gets the maximum randomness score.
_RANDOM_BITS = 64
_SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) spans, sorted by start, then `KINDS` order.

    Offsets are zero-based code points, and the end is exclusive. An `assign` span covers the full
    match, including the variable name. Spans of different kinds may overlap.
    """

    @arrow_udf("array<struct<kind: string, start: bigint, end: bigint>>")
    def scan_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            span_lists = [
                secret_spans(text, min_score) for text in _prefilter_texts(texts)
            ]
            yield pa.array(span_lists, pa.list_(_SPAN))

    return docs.withColumn("secrets", scan_udf(valid_utf8_text()))


def redact_secrets(
    docs: DataFrame, mask: str = "[SECRET]", min_score: float = MIN_SCORE
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping spans and preserving nulls."""

    def redact_text(text: str) -> str | None:
        parts, last_end = [], 0
        for _, start, end in secret_spans(text, min_score):
            if start >= last_end:
                parts += [text[last_end:start], mask]
            last_end = max(last_end, end)
        return "".join(parts) + text[last_end:] if parts else None

    @arrow_udf("string")
    def redact_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            yield pa.array(map(redact_text, _prefilter_texts(texts)), pa.string())

    return docs.withColumn("text", coalesce(redact_udf(valid_utf8_text()), "text"))


def secret_spans(text: str, min_score: float = MIN_SCORE) -> list[tuple[str, int, int]]:
    """Return the secret spans in a text, skipping literals already matched exactly by a pattern."""
    assign_matches = [
        match
        for match in _ASSIGN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_CHARS
    ]
    spans = [("assign", *match.span()) for match in assign_matches]
    spans += [("access", *match.span()) for match in _ACCESS.finditer(text)]
    spans += [("hex", *match.span()) for match in _HEX.finditer(text)]
    matched_spans = {span[1:] for span in spans} | {
        match.span(2) for match in assign_matches
    }
    spans += [
        ("literal", *span)
        for span in sorted(_find_secret_literals(text, min_score) - matched_spans)
    ]
    return sorted(spans, key=lambda span: span[1])


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that cannot contain a secret with the empty string."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def _find_secret_literals(text: str, min_score: float) -> set[tuple[int, int]]:
    """Return the spans of literals that score at least `min_score`.

    Values only flow forward, so one reverse pass propagates each name's weight to its sources.
    """
    assignments = parse_assignments(text)
    weights = [_name_weight(assignment.name) for assignment in assignments]
    spans = set()
    for i in reversed(range(len(assignments))):
        weight = weights[i]
        if weight < min_score:
            continue
        for source in assignments[i].sources:
            weights[source] = max(weights[source], weight)
        for literal in assignments[i].literals:
            if weight * _literal_weight(literal) >= min_score:
                spans.add((literal.start, literal.end))
    return spans


def _name_weight(name: str) -> float:
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    normalized = "_".join(words)
    return next(
        (weight for pattern, weight in _SENSITIVE_NAMES if pattern.search(normalized)),
        0.0,
    )


def _literal_weight(literal: Token) -> float:
    """Score how closely a literal resembles a secret, from 0 to 1.

    Placeholders and unknown variables score 0, and prose is penalized. Long, high-entropy strings
    with mixed character classes score highest.
    """
    value = literal.text
    if len(value) < _MIN_LITERAL_CHARS or _PLACEHOLDER.fullmatch(value):
        return 0.0
    if literal.kind == "word" and _PLAIN_WORDS.fullmatch(value):
        return 0.0
    char_counts = Counter(value)
    entropy_bits = sum(
        count * math.log2(len(value) / count) for count in char_counts.values()
    )
    n_char_classes = sum(
        any(map(predicate, char_counts)) for predicate in _CHARACTER_CLASSES
    )
    weight = (
        0.25 + 0.1 * min(n_char_classes, 3) + 0.35 * min(entropy_bits / _RANDOM_BITS, 1)
    )
    weight += 0.1 * (literal.kind == "string")
    is_sentence = char_counts[" "] > 1 and value[0].isupper()
    return weight * (0.4 if is_sentence else 1)
