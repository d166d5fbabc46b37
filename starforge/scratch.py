"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`.

A written table outlives any executor and cuts the lineage. It also has a known size: Spark
broadcasts it only if it is under `spark.sql.autoBroadcastJoinThreshold`, and otherwise joins it
by a plain shuffle, in which adaptive execution can split hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starforge.session import is_local_mode, session_defaults
from starforge.storage import ManagedFolder, new_unique_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It may be unset only in local mode, where it falls back to the JVM temp directory, the default
    location for shuffle files.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return "file:" + spark._jvm.System.getProperty("java.io.tmpdir")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the application or enclosing `scratch_scope` ends."""
    return new_unique_path(_scope.get() or _get_application_folder(spark), label)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a folder with the lifetime of a `new_scratch_path`; callers may remove it earlier."""
    return ManagedFolder(spark, _scope.get() or _get_application_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so it does not accumulate in long-running jobs."""
    folder = ManagedFolder(spark, _get_application_folder(spark), "scope")
    token = _scope.set(folder.uri)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    folder = create_scratch_folder(spark, "table")
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(folder.uri, mode="append", partitionBy=list(partition_by) or None)
    table = spark.read.schema(rows.schema).parquet(folder.uri)
    _table_folders[table] = folder
    return table


def build_and_materialize(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, build())


def release(*tables: DataFrame) -> None:
    """Delete tables from `materialize` that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if folder := _table_folders.pop(table, None):
            folder.remove()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes a job's shuffle files once its table is written."""
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize_with_metrics(
    rows: DataFrame, partition_by: Sequence[str] = (), **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute global aggregates in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in aggregates.items())
    )
    return materialize(observed, partition_by), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the table with its row count."""
    table, metrics = materialize_with_metrics(rows, count=count("*"))
    return table, metrics["count"]


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        folder = ManagedFolder(spark, checkpoint_dir, "starforge")
        folder.remove_on_exit()
        _application_folders.setdefault(checkpoint_dir, folder.uri)
    return _application_folders[checkpoint_dir]
