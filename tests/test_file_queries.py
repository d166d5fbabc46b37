"""Test the CSV file and archive queries against pure Python reference implementations."""

import hashlib
import re
from contextlib import suppress

import pytest

from starforge.plans import queries as loads
from starforge.schemas import GAME_COLUMNS
from starforge.sources import queries
from starforge.streaming.queries import stream_file_ingest
from tests.support import plain
from tests.support.compare import assert_published_columns, assert_rows, source_rows


def assert_result(query, spark, data_dir, expected):
    result_df = query(spark, data_dir)
    assert_published_columns(query.__name__.replace("_trial", "_load"), result_df)
    assert_rows(result_df, expected)


def read_uploads(data_dir):
    return [
        (file["file_path"], file["content"])
        for file in source_rows(data_dir, "upload_files")
    ]


def archives(data_dir):
    files = source_rows(data_dir, "export_archives")
    return [
        (file["file_path"], plain.read_csv_members(file["content"])) for file in files
    ]


def exported(data_dir, dataset):
    files = (
        file
        for file in source_rows(data_dir, "export_files")
        if file["dataset"] == dataset
    )
    return [record for file in files for record in plain.records(file["content"])]


def test_stream_file_ingest(spark, data_dir):
    expected = []
    for path, text in read_uploads(data_dir):
        for record in plain.records(text, GAME_COLUMNS):
            with suppress(ValueError):
                expected.append((path, *plain.build_natural_key_fact_row(record)))
    assert_result(stream_file_ingest, spark, data_dir, expected)
