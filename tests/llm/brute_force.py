"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import base64
import itertools
import re
from collections import Counter
from functools import cache

import tiktoken
import xxhash
from tokenizers import Tokenizer

from starforge.llm.bpe import SPLIT_PATTERN
from starforge.llm.tokens import tokenizer_file


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def compute_simhash(text, shingle_size=4):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        tokens[i : i + shingle_size] for i in range(len(tokens) - shingle_size + 1)
    ] or [tokens] * bool(tokens)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(fingerprints, max_distance=4):
    """Map each fingerprint to its connected component, linking pairs by Hamming distance."""
    components = {fp: {fp} for fp in fingerprints}
    for a, b in itertools.combinations(components, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and components[
            a
        ] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def group_by_simhash(rows, shingle_size=4, max_distance=4):
    fingerprints = [
        (doc_id, compute_simhash(text, shingle_size)) for doc_id, text in rows
    ]
    components = find_connected_components({fp for _, fp in fingerprints}, max_distance)

    def get_min_doc_id(fp):
        return min(
            {i for i, other in fingerprints if other in components[fp]} - {None},
            default=None,
        )

    return [(doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in fingerprints]


def compute_text_statistics(text):
    text, tokens = text or "", words(text)
    lines = [line for line in text.split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def find_pattern_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = f"""(?ai){key_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [("assign", assignment_pattern, 2, 8), ("access", "AKIA[A-Z0-9]+", 0, 16)]
    rules.append(("hex", "[0-9a-f]+", 0, 32))
    matches = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def remove_repeated_spans(rows, length=100):
    """Map each distinct (doc_id, text) pair to its removed spans and remaining bytes."""

    def sort_key(document):
        doc_id, text = document
        return (
            doc_id is not None,
            doc_id or 0,
            xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63,
        )

    seen, result = set(), {}
    for document in sorted(
        {(doc_id, text or "") for doc_id, text in rows}, key=sort_key
    ):
        data, spans = document[1].encode(), []
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) not in seen:
                seen.add(window)
            elif spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        bounds = [0, *itertools.chain(*spans), len(data)]
        result[document] = spans, b"".join(
            data[a:b] for a, b in zip(bounds[::2], bounds[1::2])
        )
    return result


@cache
def byte_encoding(name):
    lines = map(bytes.split, tokenizer_file(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pieces(rows, name, max_tokens, eos_id=1):
    """Tokenize and chunk documents, yielding (doc_id, index, start, length, token IDs as bytes)."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ]
        for index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, index, start, len(chunk), b"".join(
                i.to_bytes(4, "little") for i in chunk
            )


def best_fit_decreasing(lengths, capacity):
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_spaces if space >= length), default=None
        )
        if best_fit is not None:
            free_spaces.remove(best_fit)
        free_spaces.append((capacity if best_fit is None else best_fit) - length)
    return len(free_spaces)


def validate_and_count_sequences(packed_rows, capacity):
    """Assert that every sequence is contiguous and within capacity, then return their count."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
