"""Test the corpus queries on full tables against brute force, SQL or held-out labels."""

import hashlib
import html
import re
import zlib

import pytest

from starforge.llm import queries, sql
from starforge.llm.__main__ import main
from tests.llm import brute_force
from tests.support.compare import assert_matches_sql, assert_rows, source_rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def docs(corpus_dir):
    return [
        (row["doc_id"], row["text"] or "")
        for row in source_rows(corpus_dir, "documents")
    ]


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def select_leading_columns(df, ddl):
    """Assert that the leading columns match the DDL schema, then select them."""
    columns = [tuple(column.split()) for column in ddl.split(", ")]
    assert df.dtypes[: len(columns)] == columns
    return df.select(*dict(columns))


def test_simhash_groups(spark, corpus_dir, docs):
    ddl = "doc_id bigint, fingerprint string, component_id bigint"
    result_df = select_leading_columns(queries.simhash_groups(spark, corpus_dir), ddl)
    assert_rows(result_df, brute_force.group_by_simhash(docs))


def test_quality_verdicts(spark, corpus_dir, docs):
    bigint_columns = (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    )
    ddl = (
        "".join(f"{name} bigint, " for name in bigint_columns)
        + "base_failed boolean, kept boolean"
    )
    result_df = select_leading_columns(queries.quality_verdicts(spark, corpus_dir), ddl)
    assert_rows(
        result_df.drop("kept"),
        [(doc_id, *brute_force.compute_text_statistics(text)) for doc_id, text in docs],
    )


def test_secret_findings(spark, corpus_dir, docs):
    expected = []
    for doc_id, text in docs:
        spans = brute_force.find_pattern_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (serialized_spans.count(kind) for kind in ("assign", "access", "hex"))
        expected.append((doc_id, *counts, sha256(serialized_spans), serialized_spans))
    ddl = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string"
    result_df = select_leading_columns(
        queries.secret_findings(spark, corpus_dir), f"{ddl}, spans string"
    )
    assert_rows(result_df, expected)


def test_document_shards_via_cli(spark, corpus_dir, docs, tmp_path):
    main(["document_shards", corpus_dir, "--output", str(tmp_path / "shards")])
    total_bytes = sum(len(text.encode()) for _, text in docs)
    expected = [
        (doc_id, len(text.encode()), 1, 0, total_bytes) for doc_id, text in docs
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "shards")), expected)


def test_page_texts(spark, corpus_dir):
    expected = []
    for page in source_rows(corpus_dir, "pages"):
        article = "".join(re.findall("(?s)<article>.*</article>", page["html"] or ""))
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]+>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    ddl = "page_id bigint, url string, text string, n_chars bigint"
    assert_rows(
        select_leading_columns(queries.page_texts(spark, corpus_dir), ddl), expected
    )


def test_packed_sequences(spark, corpus_dir, docs):
    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    result_df = queries.packed_sequences(spark, corpus_dir)
    packed = select_leading_columns(
        result_df, f"{ddl}, sequence_id bigint, offset bigint"
    ).collect()
    pieces = brute_force.pieces(docs, queries.PACKING_TOKENIZER, 4096)
    assert_rows(
        [row[:5] for row in packed], [(*row, zlib.crc32(ids)) for *row, ids in pieces]
    )
    baseline_count = brute_force.best_fit_decreasing(
        [row.length for row in packed], 4096
    )
    assert brute_force.validate_and_count_sequences(packed, 4096) <= baseline_count + 1


def test_bpe_round_trip(spark, corpus_dir, docs):
    expected = []
    for doc_id, text in docs:
        ids = brute_force.byte_encoding(queries.BYTE_RANKS).encode_ordinary(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    ddl = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    assert_rows(
        select_leading_columns(queries.bpe_round_trip(spark, corpus_dir), ddl), expected
    )


def test_exact_duplicates(spark, corpus_dir):
    result_df = queries.exact_duplicates(spark, corpus_dir)
    assert_matches_sql(result_df, corpus_dir, sql.EXACT_DUPLICATES)


def test_repeated_passages(spark, corpus_dir, docs):
    reference = brute_force.remove_repeated_spans(docs)
    expected = []
    for doc_id, text in docs:
        (spans, remainder), n_bytes = reference[doc_id, text], len(text.encode())
        expected.append(
            (doc_id, n_bytes, n_bytes - len(remainder), len(spans), sha256(remainder))
        )
    ddl = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    assert_rows(
        select_leading_columns(queries.repeated_passages(spark, corpus_dir), ddl),
        expected,
    )


def test_both_quality_models_agree_with_held_out_labels(spark, realistic_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in source_rows(realistic_dir, "labels")
    }
    ddl = "doc_id bigint, held_out boolean, score double, predicted int"
    scored = select_leading_columns(
        queries.quality_scores(spark, realistic_dir), ddl
    ).collect()
    assert len(scored) == len(source_rows(realistic_dir, "documents"))
    tree_scores = dict(
        queries.quality_verdicts(spark, realistic_dir)
        .select("doc_id", "score")
        .collect()
    )
    held_out = [row for row in scored if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) > 0.97 * len(
        held_out
    )
    assert sum(
        round(tree_scores[doc_id]) == labels[doc_id] for doc_id, *_ in held_out
    ) > 0.97 * len(held_out)
