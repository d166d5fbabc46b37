"""A warehouse backed by a relational database.

Spark commits JDBC writes per task. To make loads atomic, executors bulk-insert into staging
tables, and a single database transaction then moves the rows into all target tables.
"""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from typing import Any, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, encode

from starforge.operators.frames import literal_frame, quoted
from starforge.schemas import Field, TableSpec
from starforge.session import is_local_mode
from starforge.sinks.load import Violation, LoadRejected
from starforge.sinks.warehouse import Warehouse, validate_table_name

# Environment variables for the PostgreSQL connection, with their defaults.
POSTGRES_VARIABLES = {
    "POSTGRES_HOST": None,
    "POSTGRES_PORT": "5432",
    "POSTGRES_DB": None,
    "POSTGRES_USER": None,
    "POSTGRES_PASSWORD": None,
}
STAGING_ATTEMPTS = 3
CATALOG_DDL = (
    "table_name string, column_name string, ordinal int, is_primary_key boolean, max_length int, "
    "row_count bigint, n_filled bigint"
)
# JDBC type codes for CHAR and VARCHAR, and the column size reported for unbounded text.
_LIMITED_TEXT_TYPES = (1, 12)
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class Database:
    """Connection settings and SQL dialect options for a database.

    `length_unit` is the encoding whose code units the database uses to measure string length.
    """

    url: str
    jdbc_class: str
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    text_type: str = "TEXT"
    key_text_type: str = "TEXT"
    length_unit: str = "UTF-32"
    rename_table: str = "ALTER TABLE {old} RENAME TO {new}"

    @classmethod
    def from_environment(cls, env: Mapping[str, str] = os.environ) -> "Database":
        """Build PostgreSQL settings from `POSTGRES_VARIABLES`, all of which must be non-empty."""
        values = {
            name: env.get(name, default) for name, default in POSTGRES_VARIABLES.items()
        }
        missing = [name for name, value in values.items() if not value]
        if missing:
            raise ValueError(f"Set the environment variables {', '.join(missing)}.")
        host, port, name, user, password = values.values()
        url = f"jdbc:postgresql://{host}:{port}/{quote(name, safe='')}?reWriteBatchedInserts=true"
        return cls(url, "org.postgresql.Driver", {"user": user, "password": password})

    @classmethod
    def embedded(cls, spark: SparkSession, name: str) -> "Database":
        """Configure an in-memory Derby database. It runs in-process, so local mode is required."""
        if not is_local_mode(spark):
            raise RuntimeError(
                "Executors in other processes can't reach an embedded database."
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:{validate_table_name(name)};create=true",
            "org.apache.derby.iapi.jdbc.AutoloadedDriver",
            text_type="CLOB",
            key_text_type="VARCHAR(32672)",
            length_unit="UTF-16",
            rename_table="RENAME TABLE {old} TO {new}",
        )


class StoredColumn(NamedTuple):
    """Column metadata reported by the database."""

    name: str
    is_primary_key: bool
    max_length: int | None


class JdbcWarehouse(Warehouse):
    """A JDBC warehouse that writes over at most `connections` concurrent connections."""

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        connections: int = 8,
        batch_size: int = 10_000,
    ):
        super().__init__(spark)
        self._database = database
        self._options = {
            "url": database.url,
            "driver": database.jdbc_class,
            "numPartitions": connections,
            "batchsize": batch_size,
            "fetchsize": batch_size,
            **database.credentials,
        }

    def __str__(self) -> str:
        return self._database.url

    def exists(self, name: str) -> bool:
        return bool(self.columns(name))

    def columns(self, name: str) -> list[StoredColumn]:
        """Return a table's columns in order, or an empty list if the table does not exist."""
        with self._connect() as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            keys = _fetch_rows(
                metadata.getPrimaryKeys(None, schema, name), ["COLUMN_NAME"]
            )
            metadata_fields = ["TABLE_NAME", "COLUMN_NAME", "DATA_TYPE", "COLUMN_SIZE"]
            rows = _fetch_rows(
                metadata.getColumns(None, schema, name, None), metadata_fields
            )
        return [
            StoredColumn(
                name=column,
                is_primary_key=[column] in keys,
                max_length=(
                    size
                    if jdbc_type in _LIMITED_TEXT_TYPES and size < _UNLIMITED
                    else None
                ),
            )
            for table, column, jdbc_type, size in rows
            if table == name
        ]

    def read(self, name: str) -> DataFrame:
        """Read a table, in parallel over equal-sized primary key ranges if it has a primary key."""
        keys = [
            _column(column.name)
            for column in self.columns(name)
            if column.is_primary_key
        ]
        n_rows = self.row_count(name) if keys else 0
        n_partitions = min(
            self._options["numPartitions"], 1 + n_rows // self._options["fetchsize"]
        )
        bounds = [
            f"(SELECT {keys[0]} FROM {_table(name)} ORDER BY {keys[0]} "
            f"OFFSET {index * n_rows // n_partitions} ROWS FETCH FIRST 1 ROW ONLY)"
            for index in range(1, n_partitions)
        ]
        predicates = [
            " AND ".join(
                f"{keys[0]} {op} {bound}"
                for op, bound in zip((">=", "<"), pair)
                if bound
            )
            or "1 = 1"
            for pair in pairwise([None, *bounds, None])
        ]
        reader = self.spark.read.options(**self._options)
        return reader.jdbc(self._database.url, _table(name), predicates=predicates)

    def catalog(self, names: Iterable[str]) -> DataFrame:
        """Return one row per column with its ordinal, primary key flag, max length and counts.

        The row and non-null counts are computed by the database.
        """
        rows = []
        for name in names:
            columns = self.columns(name)
            exprs = (
                f"COUNT(CASE WHEN {_column(c.name)} IS NOT NULL THEN 1 END)"
                for c in columns
            )
            n_rows, *counts = self._totals(name, ["COUNT(*)", *exprs])
            for ordinal, (column, n_non_null) in enumerate(zip(columns, counts), 1):
                rows.append(
                    (name, column.name, ordinal, *column[1:], n_rows, n_non_null)
                )
        return literal_frame(self.spark, rows, CATALOG_DDL)

    def run_all(self, actions: Iterable[Callable[[], Any]]) -> list[Any]:
        """Run actions sequentially to respect the connection limit and avoid deadlocks."""
        return [action() for action in actions]

    def row_count(self, name: str) -> int:
        """Return a table's row count, computed by the database."""
        return self._totals(name, ["COUNT(*)"])[0]

    def execute(self, statements: Iterable[str]) -> None:
        """Run SQL statements in one transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        sql = self._database.rename_table
        with self._staged(tables) as staging:
            drops = [
                f"DROP TABLE {_table(name)}" for name in tables if self.exists(name)
            ]
            renames = [
                sql.format(old=_table(staging[name]), new=_table(name))
                for name in tables
            ]
            self.execute(drops + renames)
        return {name: self.row_count(name) for name in tables}

    def refresh(
        self, tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
    ) -> dict[str, int]:
        """Reload tables, truncating existing ones to preserve their keys, indexes and grants."""
        tables = {spec.name: tables[spec.name] for spec in specs}
        limits = {
            spec.name: self._limits(spec.name) or _get_max_lengths(spec)
            for spec in specs
        }
        self._require_fit(tables, limits)
        with self._staged(tables) as staging:
            ddl_statements = [
                (
                    f"TRUNCATE TABLE {_table(spec.name)}"
                    if self.exists(spec.name)
                    else self._ddl(spec)
                )
                for spec in specs
            ]
            inserts = [
                self._copy(staging[name], name, df) for name, df in tables.items()
            ]
            self.execute(ddl_statements + inserts)
        return {name: self.row_count(name) for name in tables}

    def _create(self, spec: TableSpec) -> None:
        self.execute([self._ddl(spec)])

    def _append(self, name: str, df: DataFrame) -> None:
        self._require_fit({name: df}, {name: self._limits(name)})
        with self._staged({name: df}) as staging:
            self.execute([self._copy(staging[name], name, df)])

    def _limits(self, name: str) -> dict[str, int | None]:
        return {column.name: column.max_length for column in self.columns(name)}

    def _require_fit(
        self,
        tables: Mapping[str, DataFrame],
        limits: Mapping[str, Mapping[str, int | None]],
    ) -> None:
        """Validate string lengths up front, since SQL silently truncates excess trailing spaces."""
        violations = []
        for name, df in tables.items():
            too_long = {}
            for column in (column for column in df.columns if limits[name].get(column)):
                text = quoted(column).cast("string")
                is_utf16 = self._database.length_unit == "UTF-16"
                length = (
                    F.length(encode(text, "UTF-16BE")) / 2
                    if is_utf16
                    else F.length(text)
                )
                too_long[column] = count_if(length > limits[name][column])
            counts = df.agg(*too_long.values()).first() if too_long else ()
            violations += [
                Violation(name, f"{c}: too_long", n, None)
                for c, n in zip(too_long, counts)
                if n
            ]
        if violations:
            raise LoadRejected(violations)

    def _totals(self, name: str, aggregates: Sequence[str]) -> list[int]:
        query = f"SELECT {', '.join(aggregates)} FROM {_table(name)}"
        with self._connect() as connection:
            result_set = connection.createStatement().executeQuery(query)
            return _fetch_rows(result_set, range(1, len(aggregates) + 1))[0]

    @contextmanager
    def _staged(self, tables: Mapping[str, DataFrame]) -> Iterator[dict[str, str]]:
        """Write the DataFrames to new staging tables, which are dropped on exit."""
        staging = {name: f"staging_{uuid.uuid4().hex}" for name in tables}
        try:
            for name, df in tables.items():
                self._stage(staging[name], df)
            yield staging
        finally:
            self.execute(
                [f"DROP TABLE {_table(t)}" for t in staging.values() if self.exists(t)]
            )

    def _stage(self, name: str, df: DataFrame) -> None:
        """Write a staging table, retrying from scratch on a row count mismatch.

        Spark reruns a task that is lost after committing, which duplicates its rows.
        """
        expected = df.count()
        for _ in range(STAGING_ATTEMPTS):
            self._insert(name, df)
            if self.row_count(name) == expected:
                return
        raise RuntimeError(
            f"{name} never held exactly the {expected} rows that were sent to it."
        )

    def _insert(self, name: str, df: DataFrame) -> None:
        df.write.save(
            format="jdbc", mode="overwrite", dbtable=_table(name), **self._options
        )

    def _ddl(self, spec: TableSpec) -> str:
        columns = ", ".join(
            f"{_column(f.name)} {self._sql_type(f, spec)}" for f in spec.fields
        )
        return f"CREATE TABLE {_table(spec.name)} ({columns}, PRIMARY KEY ({_column(spec.key)}))"

    def _sql_type(self, field_spec: Field, spec: TableSpec) -> str:
        if field_spec.max_length:
            return f"VARCHAR({field_spec.max_length})"
        if field_spec.type != "string":
            return field_spec.type.upper()
        is_key = field_spec.name == spec.key
        return self._database.key_text_type if is_key else self._database.text_type

    def _copy(self, source: str, target: str, df: DataFrame) -> str:
        """Build the INSERT statement that copies `source` into `target`.

        Casts could truncate strings, so none are used: oversized values fail the transaction.
        """
        columns = ", ".join(map(_column, df.columns))
        return f"INSERT INTO {_table(target)} ({columns}) SELECT {columns} FROM {_table(source)}"

    def _connect(self) -> closing[Any]:
        jvm = self.spark._jvm
        registry = jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        registry.register(self._database.jdbc_class)
        properties = jvm.java.util.Properties()
        for name, value in self._database.credentials.items():
            properties.setProperty(name, value)
        return closing(
            jvm.java.sql.DriverManager.getConnection(self._database.url, properties)
        )


def _fetch_rows(result_set: Any, columns: Iterable[str | int]) -> list[list]:
    """Fetch all rows of a small JDBC result set, such as metadata or aggregates."""
    rows = []
    while result_set.next():
        rows.append([result_set.getObject(column) for column in columns])
    return rows


def _get_max_lengths(spec: TableSpec) -> dict[str, int | None]:
    return {field_spec.name: field_spec.max_length for field_spec in spec.fields}


def _table(name: str) -> str:
    return _column(validate_table_name(name))


def _column(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
