"""End-to-end tests for the corpus pipeline, checking the output of each stage."""

import zlib

import corpus_pipeline
from starforge.llm.queries import PACKING_TOKENIZER
from starforge.scratch import materialize
from starforge.sources.tables import read_table
from tests.llm import brute_force
from tests.support.compare import assert_rows


def test_pipeline_filters_deduplicates_redacts_and_packs(spark, odd_dir):
    source_df = docs_df = read_table(spark, odd_dir, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = materialize(stage(spark, docs_df, odd_dir))
        stage_outputs[name] = docs_df.collect()
    filtered, exact_deduped, near_deduped, redacted, packed = stage_outputs.values()

    def get_matching_ids(rows, doc_ids):
        return sorted(row.doc_id for row in rows if row.doc_id in doc_ids)

    assert get_matching_ids(filtered, range(100, 400)) == [
        n for n in range(100, 400) if n % 4
    ]
    edge_case_ids = [1, 2, 3, 8, 9, 500, 501, 502, 503]
    assert get_matching_ids(filtered, edge_case_ids) == [8, 8, 9, 500, 501, 502, 503]
    assert get_matching_ids(exact_deduped, edge_case_ids) == [9, 501, 502, 503]
    assert sorted(row.text for row in exact_deduped) == sorted(
        {row.text for row in filtered}
    )
    assert get_matching_ids(near_deduped, edge_case_ids) == [9, 501, 503]

    (changed,) = set(redacted) - set(near_deduped)
    assert changed.text.endswith(". [SECRET]") and changed.n_chars == len(changed.text)
    assert len(redacted) == len(near_deduped) and all(
        row.score == row.identity == "x" for row in redacted
    )

    pieces = brute_force.pieces([row[:2] for row in redacted], PACKING_TOKENIZER, 4096)
    assert_rows(
        [row[:5] for row in packed], [(*row, zlib.crc32(ids)) for *row, ids in pieces]
    )
    assert brute_force.validate_and_count_sequences(packed, 4096) > 1


def test_empty_corpus_produces_no_pieces(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0
