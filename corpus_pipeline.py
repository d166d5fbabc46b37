"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first to reduce the work in later stages. Exact deduplication runs before the
more expensive near-deduplication. The remaining text has its secrets redacted, and is then
tokenized and packed.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including extra ones, and all return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starforge.llm.documents import unique_column_name
from starforge.llm.exact_dedup import drop_exact_duplicates
from starforge.llm.quality_classifier import fit_line_model, filter_by_quality_score
from starforge.llm.queries import packing_plan, training_labels
from starforge.llm.secret_scan import redact_secrets
from starforge.llm.simhash import drop_near_duplicates
from starforge.scratch import materialize, release
from starforge.session import build_session
from starforge.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line quality model, including those with null or empty text.

    The model is fitted on the labelled documents in `sf_dir`. IDs and duplicates have no effect.
    """
    model = fit_line_model(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return filter_by_quality_score(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each connected component of SimHash near-duplicates.

    Texts without words form one group. A null ID is kept only if its group has no non-null ID.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. No rows are dropped.

    All other rows, including those with null or empty text, are unchanged.
    """
    original_col = unique_column_name(docs, "given")
    masked_df = redact_secrets(docs.withColumn(original_col, col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("text") != col(original_col), length).otherwise(
            col("n_chars")
        )
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences. Null text yields a single end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
