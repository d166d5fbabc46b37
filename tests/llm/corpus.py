"""Generators for small synthetic test corpora, including edge-case rows."""

import random

from tests.support.compare import create_local_df

DOCUMENT_DDL = "doc_id bigint, text string"
_SYLLABLES = "an ber ce do él fa gün hi jo ka lu mo ña or pi ru se ti um ve".split()
_COMMON_WORDS = "the of and a to in is it".split()


def prose(seed, n_words):
    """Generate paragraphs of synthetic sentences. Different seeds give unrelated texts."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(4, 16))
        words = [
            (
                rng.choice(_COMMON_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
            )
            for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("   \n"))
        n_words -= length
    return "".join(sentences).strip()


def junk(seed, n_words):
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    rng = random.Random(seed)
    words = prose(seed, n_words).split()
    if seed % 3 == 0:
        return " ".join(word.upper() + "!!" for word in words)
    if seed % 3 == 1:
        return " ".join(word + 3 * rng.choice("#$%&*") for word in words)
    return " ".join(words[:1] * n_words)


def make_edge_case_rows():
    """Return null, empty, blank and very long texts, null IDs, and duplicate IDs, texts and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\v\f"),
        (4, "one"),
        (5, "Zwei WÖRTER  \x1c\x00 😀 中文\r\n\r\nit's  1234"),
        (6, prose(6, 30_000)),
        (7, "x" * 20_000),
        (8, prose(8, 90)),
        (8, prose(8, 90)),
        (9, prose(8, 90)),
        (10, prose(10, 70)),
        (10, prose(11, 70)),
        (None, prose(12, 60)),
        (None, prose(10, 70)),
        (None, None),
        (-(2**62), prose(13, 55)),
        (2**62, prose(13, 55) + "\n" + prose(14, 20)),
    ]


def documents(spark, rows):
    return create_local_df(spark, DOCUMENT_DDL, rows).repartition(3)


def make_labelled_documents(spark, n_documents=400):
    """Return documents and their quality labels. Every fourth document is low quality."""
    texts = [
        (n, (prose if n % 4 else junk)(n, 20 + 7 * n % 200)) for n in range(n_documents)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(n_documents)]
    return documents(spark, texts), create_local_df(
        spark, "doc_id bigint, quality int", labels
    )
