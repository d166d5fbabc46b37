"""Tests for reading folders of CSV files and archives. All corrupt content is synthetic."""

import random
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from starforge.schemas import table
from starforge.sources.files import (
    land_files,
    list_files,
    decode_file_path,
    encode_file_path,
)
from tests.support.compare import assert_rows, create_local_df, rows
from tests.support.odd_tables import BOM, PATHS, build_zip


@pytest.fixture
def files_of(spark, tmp_path):
    """Return a helper that writes files to a folder and lists them."""

    def write_and_list(**contents):
        folder = tmp_path / "in"
        folder.mkdir(exist_ok=True)
        for name, content in contents.items():
            data = content.encode() if isinstance(content, str) else content
            (folder / name.replace("_", ".")).write_bytes(data)
        return list_files(spark, str(folder))

    return write_and_list


def make_edge_case_csv():
    rng = random.Random(3)
    fields = [
        "1",
        "",
        "NA",
        '"a,b"',
        '"x\n\ny"',
        '"q""\r\n1,2,3\n"""',
        "é\\",
        f"{BOM}z",
        '""',
    ]
    fields += ['5" tall', '"a"b"c', '""""""""""', '"\r"']
    lines = (
        ",".join(rng.choices(fields, k=rng.choice([0, 2, 3, 3, 3, 5])))
        for _ in range(40)
    )
    header = f'{BOM}\n"b",a,"long\nname"\r\n'
    return header + "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)


def test_encoded_paths_round_trip_and_stay_in_landing_folder(spark, tmp_path):
    paths = [*PATHS, "p" * 200, "p" * 200 + "_x", "p" * 199 + "é"]
    files_df = create_local_df(
        spark, "file_path string, content string", [(path, "x") for path in paths]
    )
    folder = tmp_path / "landing"
    assert land_files(
        files_df, str(folder), encode_file_path(col("file_path"), ".csv")
    ) == len(paths)
    listing_df = list_files(spark, str(folder), "*.csv")
    assert_rows(
        listing_df.select(decode_file_path(col("file_path"), ".csv")), zip(paths)
    )
    assert list(tmp_path.iterdir()) == [folder]


def make_corrupt_archives():
    uncompressed = build_zip(
        [("clubs.csv", "a\n1\n"), ("games.csv", "a\n12345\n")], zipfile.ZIP_STORED
    )
    compressed = build_zip([("games.csv", "a\n12345\n")], zipfile.ZIP_BZIP2)
    return {
        "flipped_zip": uncompressed.replace(b"12345", b"12346"),
        "garbled_zip": compressed.replace(b"BZh9", b"BZx9"),
        "cut_zip": uncompressed[:-30],
        "headless_zip": uncompressed[20:],
        "text_zip": b"no archive",
        "empty_zip": b"",
    }
