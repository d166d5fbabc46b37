"""Compare DataFrames with expected rows or DuckDB query results, ignoring row order."""

import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(spark, ddl, values):
    """Create a small DataFrame as a local relation, so reading it starts no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def rows(data):
    """Return the rows of a DataFrame, Arrow table or list as a sorted list of tuples."""
    if hasattr(data, "toArrow"):
        data = data.toArrow()
    if isinstance(data, pa.Table):
        data = zip(*(column.to_pylist() for column in data.columns))
    return sorted((tuple(map(_normalize_value, row)) for row in data), key=_order)


def assert_rows(actual, expected, rel=1e-9):
    """Assert that rows match, including duplicates, with relative tolerance `rel` for floats."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = tuple(
            pytest.approx(v, rel=rel) if isinstance(v, float) else v
            for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def source_rows(data_dir, table):
    """Read a source table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assert_matches_sql(result_df, data_dir, sql):
    """Assert that column names, type categories and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    actual_types = to_arrow_schema(result_df.schema).types
    assert list(map(_get_type_category, actual_types)) == list(
        map(_get_type_category, expected.schema.types)
    )
    assert_rows(result_df, expected)


def assert_published_columns(query_name, result_df):
    """Assert that the result exactly matches the query's published schema, if one is recorded."""
    lines = Path(__file__).with_name("result_columns.txt").read_text().splitlines()
    actual_ddl = ", ".join(map(" ".join, result_df.dtypes))
    assert actual_ddl == dict(line.split(": ") for line in lines).get(
        query_name, actual_ddl
    )


def _get_type_category(arrow_type):
    """Return the type category, ignoring integer width because DuckDB widens counts and sums."""
    if pa.types.is_integer(arrow_type) or getattr(arrow_type, "scale", None) == 0:
        return "integer"
    return str(arrow_type).removeprefix("large_").partition("[")[0]


def _normalize_value(value):
    if isinstance(value, datetime.datetime):
        return value.astimezone(datetime.timezone.utc).isoformat()
    return value.isoformat() if isinstance(value, datetime.date) else value


def _order(row):
    return [(value is None, 0 if value is None else value) for value in row]
