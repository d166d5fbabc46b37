"""Readers for the source tables in a data directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starforge.concurrency import run_in_parallel


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables in parallel and return them keyed by name."""
    readers = [partial(read_table, spark, data_dir, name) for name in names]
    return dict(zip(names, run_in_parallel(spark, readers)))
