"""Warehouses that store each table as a Parquet folder, with or without a catalog.

File storage has no multi-table transactions, so a table is marked as pending while it, or any table
updated with it, is being written. Reading a pending table raises an error, so readers never see a
new fact table with stale dimensions. Rerunning an interrupted job completes the update.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starforge.operators.frames import empty_frame
from starforge.schemas import TableSpec
from starforge.sinks.warehouse import Warehouse, validate_table_name
from starforge.storage import Location

log = logging.getLogger(__name__)

# With the v1 committer, files become visible on job commit rather than on each task commit.
_COMMITTER_V1_OPTIONS = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


class UnfinishedWrite(RuntimeError):
    """Raised when a write to a table is still in progress or was interrupted."""


class FolderWarehouse(Warehouse):
    """A warehouse that stores tables at `<root>/<name>` on any file system Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = Location(spark, root).uri

    def __str__(self) -> str:
        return self.root

    def path(self, name: str) -> str:
        """Return the path of the table's folder."""
        return f"{self.root}/{validate_table_name(name)}"

    def exists(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).holds_data()

    def read(self, name: str) -> DataFrame:
        self.require_settled(name)
        return self.spark.read.parquet(self.path(name))

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        self._refuse_own_input(tables)
        with self.changing(tables):
            writes = [
                partial(self._replace_one, name, df) for name, df in tables.items()
            ]
            return dict(zip(tables, self.run_all(writes)))

    @contextmanager
    def changing(self, names: Iterable[str], note: str = "replacing") -> Iterator[None]:
        """Write `note` to each table's pending marker and clear it only if the block succeeds."""
        markers = [self._mark(name) for name in names]
        for marker in markers:
            marker.write_text(note)
        yield
        for marker in markers:
            marker.write_text("")

    def pending(self, name: str) -> str:
        """Return the note in the table's pending marker, or an empty string if not pending."""
        return self._mark(name).read_text()

    def is_complete(self, name: str) -> bool:
        """Return whether the table exists and is not pending."""
        return self.exists(name) and not self.pending(name)

    def require_settled(self, name: str) -> None:
        """Raise `UnfinishedWrite` if the table is pending."""
        if self.pending(name):
            raise UnfinishedWrite(
                f"{self.path(name)} is half written; run its job again."
            )

    def _mark(self, name: str) -> Location:
        return Location(self.spark, f"{self.root}/_pending/{validate_table_name(name)}")

    def _refuse_own_input(self, tables: Mapping[str, DataFrame]) -> None:
        """Raise `ValueError` if any DataFrame reads from a table that is being overwritten.

        Spark clears the target folder before computing the new rows, which would delete the input.
        """
        existing_paths = (self.path(name) for name in tables if self.exists(name))
        target_dirs = tuple(urlsplit(path).path + "/" for path in existing_paths)
        if not target_dirs:
            return
        for name, df in tables.items():
            if any(
                unquote(urlsplit(uri).path).startswith(target_dirs)
                for uri in df.inputFiles()
            ):
                raise ValueError(
                    f"The new rows of {name} come from a table that they replace."
                )

    def _replace_one(self, name: str, df: DataFrame) -> int:
        observation = Observation()
        self._write(
            name, df.observe(observation, count("*").alias("rows")), "overwrite"
        )
        row_count = observation.get["rows"]
        log.info("Stored %d rows in %s", row_count, self.path(name))
        return row_count

    def _create(self, spec: TableSpec) -> None:
        self._append(spec.name, empty_frame(self.spark, spec.ddl))

    def _append(self, name: str, df: DataFrame) -> None:
        self._write(name, df, "append")

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        df.write.options(**_COMMITTER_V1_OPTIONS).parquet(self.path(name), mode)


class CatalogWarehouse(FolderWarehouse):
    """A warehouse backed by a catalog database, which is created if it does not exist."""

    def __init__(self, spark: SparkSession, database: str):
        self.database = validate_table_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        super().__init__(spark, spark.catalog.getDatabase(self.database).locationUri)

    def __str__(self) -> str:
        return f"the database {self.database}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._table(name))

    def read(self, name: str) -> DataFrame:
        self.require_settled(name)
        return self.spark.table(self._table(name))

    def _table(self, name: str) -> str:
        return f"`{self.database}`.`{validate_table_name(name)}`"

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        writer = df.write.options(**_COMMITTER_V1_OPTIONS)
        if mode == "append" and self.exists(name):
            writer.insertInto(self._table(name))
        else:
            # Set an explicit path so that files left by an interrupted write don't block a retry.
            writer.saveAsTable(self._table(name), "parquet", mode, path=self.path(name))
