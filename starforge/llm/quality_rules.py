"""Quality filtering with two fixed rules and a boosted-tree model over document statistics.

Monotonic constraints ensure that more symbols, exclamations or repetition never raise a score and
more words never lower it, regardless of label noise.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from starforge.llm.arrays import text_chunks
from starforge.llm.boosting import Forest, fit_forest
from starforge.llm.documents import valid_utf8_text, with_struct_fields
from starforge.llm.labels import labelled_sample
from starforge.llm.text_stats import CHUNK_BYTES, count_lines, counts_to_ratios

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_SCORE = 0.5
MAX_TRAINING_DOCUMENTS = 20_000

# Monotonic constraint per feature: increasing (1), decreasing (-1) or unconstrained (0).
FEATURES = {
    "log_words": 1,
    "word_length": 0,
    "log_line_words": 0,
    "letters": 1,
    "capitals": 0,
    "digits": 0,
    "symbols": -1,
    "exclamations": -1,
    "others": -1,
    "stops": 0,
    "commas": 0,
    "short_words": 0,
    "new_words": 1,
    "echo_words": -1,
    "repeat_words": -1,
    "duplicate": -1,
    "capitalised": 0,
    "finished": 1,
}
_REPORTED_COUNTS = {
    "n_words": "words",
    "word_chars": "word_chars",
    "n_symbols": "symbols",
    "n_dup_lines": "duplicate",
    "n_repeat_words": "repeat_words",
}


def fit_quality_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> Forest:
    """Fit the boosted trees on the statistics of at most `max_documents` labelled documents.

    Without labelled documents every score is 0.5, so only the fixed rules affect filtering.
    """

    @arrow_udf("array<float>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            yield pa.array(
                list(_build_features(_totals(texts))), pa.list_(pa.float32())
            )

    sample = labelled_sample(docs, labels, max_documents)
    features_df = sample.select(
        "draw", "label", extract_features("text").alias("features")
    )
    table = features_df.distinct().orderBy("draw").limit(max_documents).toArrow()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        features, table["label"].to_numpy(), list(FEATURES.values()), depth=3
    )


def apply_quality_rules(
    docs: DataFrame, model: Forest, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add each text's statistics, `base_failed`, the model's `score` and the `kept` flag.

    - `n_words` and `word_chars`: the number of words and of code points in them;
    - `n_symbols`: occurrences of the characters `#*$%&|<>`;
    - `n_dup_lines`: lines that contain a word and duplicate an earlier line;
    - `n_repeat_words`: words in a repeated trigram, including its first occurrence.

    A text fails the fixed rules if it has under 50 words (including null and empty texts), or if
    over half its words are in repeated trigrams. Rows are evaluated independently on their full
    text, so ids are ignored and duplicates get the same result. Existing columns with the output
    names are replaced.
    """
    fields = [*_REPORTED_COUNTS, "score"]

    @arrow_udf(
        ", ".join(f"{name} bigint" for name in _REPORTED_COUNTS) + ", score double"
    )
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(batches, CHUNK_BYTES):
            totals = _totals(texts)
            counts = [totals[name] for name in _REPORTED_COUNTS.values()]
            scores = model.probability(_build_features(totals))
            yield pa.StructArray.from_arrays([*counts, scores], fields)

    n_words = col("n_words")
    n_repeats = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(
        docs, compute_metrics(valid_utf8_text()), fields
    ).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & (col("score") >= min_score)}
    )


def _totals(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = count_lines(texts.to_pylist())
    return {name: lines.per_text(values) for name, values in lines.counts.items()}


def _build_features(totals: dict[str, np.ndarray]) -> np.ndarray:
    values = counts_to_ratios(totals) | {
        "log_words": np.log1p(totals["words"]),
        "word_length": totals["word_chars"] / np.maximum(totals["words"], 1),
        "log_line_words": np.log1p(totals["words"] / np.maximum(totals["filled"], 1)),
    }
    return np.stack([values[name] for name in FEATURES], axis=1, dtype=np.float32)
