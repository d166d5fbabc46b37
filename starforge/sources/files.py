"""File lists: DataFrames with one row per file, used as input to the CSV and archive readers.

Each row has a `uri`, a `length` and a `file_path` that identifies the file in results and reports.
Archives stored in a table may provide their bytes in a `content` column instead.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    sha2,
    substr,
    substring_index,
    translate,
    url_decode,
    url_encode,
    when,
)

from starforge.operators.frames import literal_frame, union_all
from starforge.scratch import materialize, materialize_with_metrics, new_scratch_path
from starforge.session import get_shuffle_partitions
from starforge.sources.tasks.streams import list_folders, write_files
from starforge.storage import Location

FOLDERS_PER_TASK = 200
NAMES_PER_TASK = 1_000
TASK_BYTES = 32 << 20
# The minimum input size that justifies a task, and the estimated cost of opening a file in bytes.
_MIN_TASK_BYTES = 1 << 20
_OPEN_COST_BYTES = 64 << 10
_MAX_NAME_LENGTH = 200


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list files whose names match `pattern`, with paths relative to `folder`.

    The traversal is spread over more tasks as subdirectories are found, and the result is
    materialized. Unlike Spark's built-in sources, this includes empty files and names that start
    with a dot or an underscore.
    """
    root = Location(spark, folder)
    if not root.exists():
        raise FileNotFoundError(f"{folder} doesn't exist")
    folders_df = literal_frame(spark, [(root.uri,)], "uri string")
    file_dfs = []
    walk = partial(list_folders, pattern, FOLDERS_PER_TASK)
    while True:
        entries_df, metrics = materialize_with_metrics(
            folders_df.mapInArrow(walk, "uri string, length bigint"),
            unopened=count_if(isnull("length")),
        )
        file_dfs.append(entries_df.filter(isnotnull("length")))
        if not metrics["unopened"]:
            return describe(union_all(file_dfs).toDF("path", "length"), root.uri)
        n_tasks = min(metrics["unopened"], get_shuffle_partitions(spark))
        folders_df = entries_df.filter(isnull("length")).repartition(n_tasks)


def repartition_file_list(files_df: DataFrame) -> DataFrame:
    """Repartition a file list for reading, based on file count and total size."""
    if "length" not in files_df.columns:
        return files_df
    count, n_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    return files_df.repartition(
        compute_read_task_count(files_df.sparkSession, count, n_bytes or 0)
    )


def compute_read_task_count(spark: SparkSession, n_files: int, n_bytes: int) -> int:
    """Return the task count for reading `n_files` files or file splits totaling `n_bytes`.

    Small-file overhead alone yields at most two tasks per core. More tasks would only produce more
    small output files, which every downstream step would have to open.
    """
    n_cores = spark.sparkContext.defaultParallelism
    cost = n_bytes + n_files * _OPEN_COST_BYTES
    active_cores = min(n_cores, math.ceil(cost / _MIN_TASK_BYTES))
    tasks_per_core = 2 if cost > n_cores * TASK_BYTES else 1
    return max(
        1,
        min(
            n_files, max(tasks_per_core * active_cores, math.ceil(n_bytes / TASK_BYTES))
        ),
    )


def describe(binary_files_df: DataFrame, root: str) -> DataFrame:
    """Convert a batch or streaming DataFrame from Spark's `binaryFile` source to a file list."""
    relative_path = substr("path", lit(len(root.rstrip("/")) + 2))
    basename = substring_index("path", "/", -1)
    return binary_files_df.select(
        when(col("path") == root, basename).otherwise(relative_path).alias("file_path"),
        col("path").alias("uri"),
        "length",
    )


def to_file_list(df: DataFrame) -> DataFrame:
    """Convert a DataFrame of `file_path` and string or binary `content` to a file list."""
    return df.select("file_path", col("content").cast("binary"))


def land_files(df: DataFrame, folder: str, file_name: Column) -> int:
    """Write each row's `content` to `file_name` under `folder`, and return the file count."""
    root = Location(df.sparkSession, folder)
    root.create_folder()
    files_df = df.select(
        concat(lit(f"{root.uri}/"), file_name).alias("uri"),
        col("content").cast("binary"),
    )
    return files_df.mapInArrow(write_files, "uri string").count()


def land_in_scratch(df: DataFrame, file_name: Column) -> str:
    """Write the files in `df` to a new scratch folder for folder-based jobs; return its path."""
    folder = new_scratch_path(df.sparkSession, "files")
    land_files(df, folder, file_name)
    return folder


def land_and_list_files(df: DataFrame) -> DataFrame:
    """Write the files in `df` to a scratch folder and list them with their original paths.

    The decoded paths are materialized. Otherwise Spark would repeat the decoding in every filter
    on the list, and would run it in a single task because the table is so small.
    """
    path, suffix = col("file_path"), ".file"
    files_df = list_files(
        df.sparkSession,
        land_in_scratch(df, encode_file_path(path, suffix)),
        f"*{suffix}",
    )
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = files_df.repartition(
        min(n_cores, 1 + files_df.count() // NAMES_PER_TASK)
    )
    return materialize(
        repartitioned_df.withColumn("file_path", decode_file_path(path, suffix))
    )


def flatten_file_path(file_path: Column, suffix: str) -> Column:
    """Build a flat file name from a path's encoded prefix (for readability) and SHA-256 hash."""
    prefix = left(encode_file_path(file_path, ""), lit(_MAX_NAME_LENGTH // 2))
    return concat(prefix, lit("-"), sha2(file_path, 256), lit(suffix))


def encode_file_path(file_path: Column, suffix: str) -> Column:
    """Encode a path to prevent path traversal and keep Spark from treating the file as hidden.

    Special characters are URL-encoded, with `~` in place of `%`. Long names are split into nested
    directories, and a leading dot or underscore is prefixed with `@`. `decode_file_path` reverses
    the encoding.
    """
    escaped = replace(translate(url_encode(file_path), "%", "~"), lit("*"), lit("~2A"))
    name = concat(
        regexp_replace(escaped, f"(.{{{_MAX_NAME_LENGTH}}})", "$1/"), lit(suffix)
    )
    return regexp_replace(name, "(^|/)(?=[._])", "$1@")


def decode_file_path(encoded_path: Column, suffix: str) -> Column:
    """Recover the original path from the output of `encode_file_path`."""
    path = url_decode(translate(encoded_path, "~/@", "%"))
    return left(path, length(path) - len(suffix))
