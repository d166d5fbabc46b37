"""A quality classifier that labels every line good or bad with a conditional random field (CRF).

A document's score is the length-weighted mean of its lines' probabilities of being good, which is
the expected fraction of good text. Scores depend only on the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode_outer, xxhash64

from starforge.llm.arrays import counts_to_offsets, concat_ranges, text_chunks
from starforge.llm.crf import LinearChainCRF, fit_crf
from starforge.llm.documents import valid_utf8_text, with_struct_fields
from starforge.llm.labels import labelled_sample
from starforge.llm.text_stats import (
    CHUNK_BYTES,
    LineCounts,
    count_lines,
    counts_to_ratios,
)

MIN_SCORE = 0.3
MAX_TRAINING_DOCUMENTS = 10_000
MAX_TRAINING_SEGMENTS = 20_000
SEGMENT_LINES = 4
SEGMENTS_PER_CHAIN = 2


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_segments: int = MAX_TRAINING_SEGMENTS,
) -> LinearChainCRF:
    """Fit the CRF on at most `max_segments` segments from up to `max_documents` labelled documents.

    Each line inherits its document's label, so training on whole documents would teach the model
    that labels never change within a chain. Documents are therefore split into short segments, and
    segments from different documents are concatenated. Without labels, every line scores 0.5.
    """

    @arrow_udf("array<array<array<float>>>")
    def extract_segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            yield _segment_features(count_lines(texts.to_pylist()))

    table = (
        labelled_sample(docs, labels, max_documents)
        .select(
            "draw",
            "label",
            posexplode_outer(extract_segments("text")).alias("place", "lines"),
        )
        .orderBy(xxhash64("draw", "place"))
        .limit(max_segments)
        .toArrow()
    )
    lines = table["lines"].combine_chunks()
    lengths = lines.value_lengths().to_numpy()
    n_features = line_features(count_lines([""])).shape[1]
    features = lines.flatten().flatten().to_numpy().reshape(-1, n_features)
    offsets = np.append(
        counts_to_offsets(lengths)[:-1:SEGMENTS_PER_CHAIN], len(features)
    )
    return fit_crf(features, offsets, np.repeat(table["label"].to_numpy(), lengths))


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Add `score`, from 0 to 1, and `line_scores`, each line's probability of being good.

    Null texts and texts with no words score 0. Rows are scored independently on all their lines,
    so ids are ignored and duplicates get the same score. Empty input produces no rows, and
    existing columns with the output names are replaced.
    """
    return with_struct_fields(
        docs, _build_scorer(model)(valid_utf8_text()), ["score", "line_scores"]
    )


def filter_by_quality_score(
    docs: DataFrame, model: LinearChainCRF, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least `min_score`, with their columns unchanged."""
    return docs.filter(_build_scorer(model)(valid_utf8_text())["score"] >= min_score)


def line_features(lines: LineCounts) -> np.ndarray:
    """Return per-line features. Square roots help a linear model separate small ratios from 0."""
    counts = lines.counts
    word_length = counts["word_chars"] / np.maximum(counts["words"], 1)
    size_features = [1 / np.sqrt(1 + counts["words"]), word_length / (word_length + 5)]
    ratios = list(counts_to_ratios(counts).values())
    return np.stack(
        [*size_features, *ratios, *map(np.sqrt, ratios)], axis=1, dtype=np.float32
    )


def _build_scorer(model: LinearChainCRF):
    @arrow_udf("score double, line_scores array<double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            lines = count_lines(texts.to_pylist())
            line_probs = model.marginals(line_features(lines), lines.offsets).clip(0, 1)
            lengths = lines.counts["word_chars"]
            doc_scores = lines.per_text(line_probs * lengths) / np.maximum(
                lines.per_text(lengths), 1
            )
            line_scores = pa.ListArray.from_arrays(lines.offsets, line_probs)
            yield pa.StructArray.from_arrays(
                [doc_scores, line_scores], ["score", "line_scores"]
            )

    return score


def _segment_features(lines: LineCounts) -> pa.Array:
    """Return line features as a nested array indexed by text, segment, line and feature."""
    features = line_features(lines)
    n_lines = np.diff(lines.offsets)
    row_offsets = np.arange(0, features.size + 1, features.shape[1])
    rows = pa.ListArray.from_arrays(row_offsets, features.ravel())
    start_mask = concat_ranges(np.zeros_like(n_lines), n_lines) % SEGMENT_LINES == 0
    segments = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(start_mask), len(start_mask)), rows
    )
    return pa.ListArray.from_arrays(
        counts_to_offsets(lines.per_text(start_mask)), segments
    )
