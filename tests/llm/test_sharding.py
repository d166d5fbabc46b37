"""Test sharding by extendible hashing against a recursive bucket-splitting reference."""

import pytest
from pyspark.sql.functions import coalesce, lit, octet_length, xxhash64

from starforge.llm.sharding import assign_shards, build_shard_directory, write_shards
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support.compare import assert_rows, create_local_df

ROWS = make_edge_case_rows() + [(n, prose(n % 40, 30)) for n in range(100, 400)]


def split(rows, max_bytes, bucket=1, depth=0):
    total_bytes = sum(row.n_bytes for row in rows)
    if total_bytes <= max_bytes or len({row.hash for row in rows}) == 1:
        return [(row.doc_id, row.n_bytes, bucket, depth, total_bytes) for row in rows]
    children = [
        [row for row in rows if row.hash >> (63 - depth) & 1 == bit] for bit in (0, 1)
    ]
    return [
        r
        for bit in (0, 1)
        for r in split(children[bit], max_bytes, 2 * bucket + bit, depth + 1)
    ]


@pytest.mark.parametrize("max_bytes", [2000, 10**9])
def test_only_oversized_buckets_split(spark, max_bytes):
    docs_df = documents(spark, ROWS)
    text = coalesce("text", lit(""))
    hashed_df = docs_df.withColumns(
        {"hash": xxhash64("doc_id", text), "n_bytes": octet_length(text)}
    )
    assert_rows(
        assign_shards(docs_df, max_bytes).drop("text"),
        split(hashed_df.collect(), max_bytes),
    )


def test_hashes_differing_only_in_last_bit_get_separate_shards(spark):
    sizes_df = create_local_df(
        spark, "hash bigint, n_bytes bigint", [(0, 2**30), (1, 2**30), (2**61, 1)]
    )
    directory_df, depth = build_shard_directory(sizes_df, 1)
    assert depth == 62
    assert_rows(
        directory_df.drop("slot"),
        [(2**62, 62, 2**30), (2**62 + 1, 62, 2**30), (3, 1, 1)],
    )


def test_writes_one_file_per_shard(spark, tmp_path):
    write_shards(documents(spark, ROWS), str(tmp_path / "shards"), 30_000)
    partition_dirs = list(tmp_path.glob("shards/shard_id=*"))
    assert len(partition_dirs) > 3 and all(
        len(list(path.glob("*.parquet"))) == 1 for path in partition_dirs
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), ROWS
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    conflicting_columns = dict.fromkeys(
        ["slot", "hash", "n_bytes", "shard_id"], lit("x")
    )
    docs_df = documents(spark, [(1, "é")]).withColumns(conflicting_columns)
    assert_rows(assign_shards(docs_df), [(1, "é", "x", "x", 2, 1, 0, 2)])
    assert assign_shards(docs_df.limit(0)).count() == 0
