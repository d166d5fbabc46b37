"""The base class and table operations shared by all warehouse backends."""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from starforge.concurrency import run_in_parallel
from starforge.operators.frames import (
    explode_variants,
    literal_frame,
    quoted,
    union_all,
)
from starforge.schemas import TableSpec

log = logging.getLogger(__name__)


class ColumnMismatchError(ValueError):
    """Raised when a batch's column names or types do not match the target table."""


class Warehouse(ABC):
    """A collection of named tables. Each table supports a single writer at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self, name: str) -> DataFrame:
        """Read the current contents of the table."""

    @abstractmethod
    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Create or overwrite the tables, including their schemas, and return their row counts."""

    @abstractmethod
    def _create(self, spec: TableSpec) -> None:
        """Create an empty table."""

    @abstractmethod
    def _append(self, name: str, df: DataFrame) -> None:
        """Atomically append rows that match the table's schema."""

    def run_all(self, actions: Iterable[Callable[[], Any]]) -> list[Any]:
        """Run actions on different tables, in parallel if the backend supports it."""
        return run_in_parallel(self.spark, actions)

    def read_all(self, specs: Sequence[TableSpec]) -> dict[str, DataFrame]:
        """Read the tables in `specs` and return them keyed by name."""
        dfs = self.run_all([partial(self.read, spec.name) for spec in specs])
        return {spec.name: df for spec, df in zip(specs, dfs)}

    def refresh(
        self, tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
    ) -> dict[str, int]:
        """Fully refresh the tables in `specs` with conformed data, creating any missing tables."""
        return self.replace({spec.name: tables[spec.name] for spec in specs})

    def ensure(self, specs: Iterable[TableSpec]) -> list[str]:
        """Create any missing tables and return their names. Existing tables are left unchanged."""
        missing = [spec for spec in specs if not self.exists(spec.name)]
        self.run_all([partial(self._create, spec) for spec in missing])
        return [spec.name for spec in missing]

    def append(self, name: str, df: DataFrame) -> None:
        """Append a batch, matching columns by name. Existing rows are left unchanged."""
        dtypes = self.read(name).dtypes
        if sorted(df.dtypes) != sorted(dtypes):
            raise ColumnMismatchError(
                f"{name} has the columns {dtypes}, the batch has {df.dtypes}"
            )
        self._append(name, df.select(*(quoted(column) for column, _ in dtypes)))

    def report(self, name: str, df: DataFrame) -> int:
        """Write rows that need review to a table, and log a warning if there are any."""
        count = self.replace({name: df})[name]
        if count:
            log.warning(
                "%d rows were set aside in the table %s of %s", count, name, self
            )
        return count

    def record(self, name: str, metrics_df: DataFrame) -> None:
        """Store and log a single row of metrics, such as a model's holdout error."""
        row = metrics_df.first()
        log.info("%s: %s", name, row.asDict())
        self.replace(
            {name: literal_frame(self.spark, [row], metrics_df.schema.toDDL())}
        )

    def describe(self, names: Iterable[str]) -> DataFrame:
        """Return one row per column with its ordinal, data type, row count and non-null count."""
        return union_all(_describe_table(name, self.read(name)) for name in names)


def validate_table_name(name: str) -> str:
    """Validate that `name` is safe as both a directory name and a SQL identifier, and return it."""
    if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        {
            "table_name": lit(name),
            "column_name": lit(column),
            "ordinal": lit(index + 1),
            "data_type": lit(data_type),
            "row_count": col("row_count"),
            "n_filled": col("filled")[index],
        }
        for index, (column, data_type) in enumerate(df.dtypes)
    )
    non_null_counts = array(*(F.count(quoted(column)) for column in df.columns))
    counts_df = df.agg(F.count("*").alias("row_count"), non_null_counts.alias("filled"))
    return counts_df.select(explode_variants(*column_stats))
