"""Tests that reading many small files avoids redundant per-task work and excessive task counts."""

import io

import pytest

from starforge.sources import files
from tests.support.compare import assert_rows, create_local_df
from tests.test_query_plans import get_query_plan


def test_landed_paths_are_decoded_once(spark):
    paths = [f"export {n % 3}/games/_{n}.csv" for n in range(20)]
    files_df = create_local_df(
        spark, "file_path string, content string", [(path, "x") for path in paths]
    )
    listing_df = files.land_and_list_files(files_df)
    assert "translate" not in get_query_plan(listing_df)
    assert_rows(listing_df.select("file_path", "length"), [(path, 1) for path in paths])


def test_read_task_count_scales_with_bytes_not_file_count(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        files.compute_read_task_count(spark, 1_000_000, files.TASK_BYTES) == 2 * cores
    )
    assert (
        files.compute_read_task_count(spark, 1_000_000, 9 * cores * files.TASK_BYTES)
        == 9 * cores
    )
