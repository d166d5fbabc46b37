"""Corpus queries that run each operator with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from starforge.llm import bpe, quality_classifier
from starforge.llm.exact_dedup import mark_exact_duplicates
from starforge.llm.labels import is_held_out
from starforge.llm.main_text import extract_main_text
from starforge.llm.packing import SEQUENCE_TOKENS, pack_best_fit
from starforge.llm.quality_rules import apply_quality_rules, fit_quality_rules
from starforge.llm.repeats import remove_repeated_substrings
from starforge.llm.secret_scan import PATTERN_KINDS, find_secrets
from starforge.llm.sharding import assign_shards
from starforge.llm.simhash import near_duplicate_groups
from starforge.llm.tokens import token_pieces, tokenizer_file
from starforge.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    return near_duplicate_groups(
        _ensure_min_partitions(_read_documents(spark, data_dir))
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and boosted trees."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_rules(docs, training_labels(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored = apply_quality_rules(_ensure_min_partitions(docs), model)
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "score")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and the id, hash depth and size of its shard."""
    return assign_shards(_read_documents(spark, data_dir)).drop("text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(_ensure_min_partitions(pages)).select(
        "page_id", "url", "text", n_chars
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences and its token checksum."""
    return packing_plan(_ensure_min_partitions(_read_documents(spark, data_dir)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    vocabulary = bpe.read_vocabulary(tokenizer_file(BYTE_RANKS))
    encoded = bpe.encode(
        _ensure_min_partitions(_read_documents(spark, data_dir)), vocabulary
    )
    ids_csv = array_join(col("ids").cast("array<string>"), ",")
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id, size and text digest of each document's exact-duplicate group."""
    return mark_exact_duplicates(_read_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, removed byte and span counts, and a digest of the remainder."""
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("remainder")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fraction of good text with a line model fit without held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = quality_classifier.fit_line_model(docs, training_labels(spark, data_dir))
    predicted = (col("score") >= quality_classifier.MIN_SCORE).cast("int")
    return quality_classifier.score_quality(_ensure_min_partitions(docs), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents, replacing each piece's token ids with a checksum to avoid shuffling them."""
    tokenizer = tokenizer_file(PACKING_TOKENIZER, tokenizer_dir)
    pieces = token_pieces(
        docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )
    return pack_best_fit(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the DataFrame has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
