"""All-or-nothing loads: validate every table first, and write only if all of them pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from starforge.operators.conform import Conformance
from starforge.operators.frames import literal_frame, union_all
from starforge.schemas import TableSpec
from starforge.sinks.warehouse import Warehouse

QUARANTINE = "quarantine"
ROW_COUNTS_DDL = "table_name string, row_count bigint"


@dataclass(frozen=True, order=True)
class Violation:
    """One kind of validation failure in a table, with its row count and an example row or key."""

    table: str
    kind: str
    count: int
    example: str | None

    def __str__(self) -> str:
        example_suffix = f", such as {self.example}" if self.example else ""
        return f"{self.table}: {self.count} x {self.kind}{example_suffix}"


class LoadRejected(Exception):
    """Raised when validation fails before anything is written. `faults` lists the violations."""

    def __init__(self, violations: Sequence[Violation]):
        self.faults = sorted(violations)
        super().__init__("Load rejected. " + " | ".join(map(str, self.faults)))


def load(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> dict[str, int]:
    """Refresh the tables in `specs` using their declared schemas, and return their row counts.

    If `validate_tables` rejects any of them, all existing tables are left unchanged.
    """
    return warehouse.refresh(validate_tables(tables, specs), specs)


def load_with_quarantine(
    warehouse: Warehouse,
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    rejected_df: DataFrame,
) -> dict[str, int]:
    """Load tables built from validated rows, and write rejected rows to the `quarantine` table.

    Keys were already validated upstream, so the check is skipped to avoid another shuffle.
    """
    conformed = conform_tables(tables, specs)
    counts, n_quarantined = warehouse.run_all(
        [
            lambda: warehouse.refresh(conformed, specs),
            lambda: warehouse.report(QUARANTINE, rejected_df),
        ]
    )
    return {**counts, QUARANTINE: n_quarantined}


def validate_tables(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Validate all tables and return them conformed to their declared schemas.

    Raises `LoadRejected` on a nonconforming value or a null or duplicate primary key. Each
    DataFrame is evaluated here and again when written, so materialize expensive ones first.
    """
    check_dfs = []
    for index, spec in enumerate(specs):
        result = Conformance(tables[spec.name], spec)
        check_df = result.rows.select(
            lit(index), result.columns[0].cast("string"), result.reason
        )
        check_dfs.append(check_df.toDF("place", "key", "unfit"))
    violations = [
        Violation(
            specs[index].name,
            reason or f"{specs[index].key}: {key_error}",
            count,
            example,
        )
        for index, reason, key_error, count, example in _find_violations(
            union_all(check_dfs)
        ).collect()
    ]
    if violations:
        raise LoadRejected(violations)
    return conform_tables(tables, specs)


def conform_tables(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    """Conform already validated tables to their declared schemas."""
    results = {spec.name: Conformance(tables[spec.name], spec) for spec in specs}
    return {
        name: result.rows.select(*result.columns) for name, result in results.items()
    }


def row_counts_to_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Convert a load's row counts to a DataFrame of `table_name` and `row_count`."""
    return literal_frame(spark, list(counts.items()), ROW_COUNTS_DDL)


def _find_violations(checks_df: DataFrame) -> DataFrame:
    """Aggregate violations by table and kind, using one scan per table and one shuffle of keys."""
    key_error = when(isnull("key"), "null_key").when(col("count") > 1, "repeated_key")
    return (
        checks_df.groupBy("key", "place", "unfit")
        .count()
        .withColumn("key_fault", when(isnull("unfit"), key_error))
        .dropna("all", subset=["unfit", "key_fault"])
        .groupBy("place", "unfit", "key_fault")
        .agg(F.sum("count"), F.min("key"))
    )
