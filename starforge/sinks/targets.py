"""Resolve a job's `target` argument to a warehouse."""

from pyspark.sql import SparkSession

from starforge.scratch import new_scratch_path
from starforge.sinks.folder import CatalogWarehouse, FolderWarehouse
from starforge.sinks.jdbc import Database, JdbcWarehouse
from starforge.sinks.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"
POSTGRES = "postgres"


def open_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open `catalog:<database>`, `postgres` (configured from the environment) or a folder path."""
    if target == POSTGRES:
        return JdbcWarehouse(spark, Database.from_environment())
    if target and target.startswith(CATALOG_PREFIX):
        return CatalogWarehouse(spark, target.removeprefix(CATALOG_PREFIX))
    return open_folder(spark, target)


def open_folder(spark: SparkSession, target: str | None) -> FolderWarehouse:
    """Open the folder warehouse at `target`, defaulting to a temporary, application-scoped one."""
    if target and (target == POSTGRES or target.startswith(CATALOG_PREFIX)):
        raise ValueError(f"This job keeps its tables in a folder, not in {target}.")
    return FolderWarehouse(spark, target or new_scratch_path(spark, "warehouse"))
