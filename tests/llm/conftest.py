"""Dataset fixtures for the corpus queries: synthetic edge cases, empty tables and sample data."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import junk, make_edge_case_rows, prose

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept start length ids digest identity place number label draw fields".split()
)
_COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}


def write_tables(output_dir, **tables):
    """Write the tables as Parquet, padding rows with nulls and adding `CONFLICTING_COLUMNS`."""
    for name, columns in _COLUMNS.items():
        schema = pa.schema(
            {**columns, **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())}
        )
        rows = [
            dict.fromkeys(CONFLICTING_COLUMNS, "x") | dict(zip(columns, r))
            for r in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    long_text = prose(500, 3000)
    # The credential below is a fake test value.
    injected_rows = [(500, long_text), (501, long_text), (502, long_text + " More.")]
    injected_rows.append((503, f"{prose(503, 80)} token=Ab3dEf6hIj9"))
    base_rows = [
        (n, (prose if n % 4 else junk)(n, 20 + 7 * n % 200)) for n in range(100, 400)
    ]
    html = f"<nav><a>Home</a></nav><article><h1>Title</h1><p>{prose(1, 50)}</article>"
    return write_tables(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=make_edge_case_rows() + injected_rows + base_rows,
        labels=[(n, int(n % 4 > 0)) for n in range(100, 400)]
        + [(None, 1), (4, None), (101, 1)],
        pages=[(1, None, html), (1, None, html), (None, "u", None), (2, "u", "")],
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
