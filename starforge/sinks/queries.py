"""Storage jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starforge.schemas import GAME_COLUMNS
from starforge.sinks.targets import open_warehouse
from starforge.sources.tables import read_table


def append_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite `game_log` with the games export, then append all updates without deduplicating."""
    warehouse = open_warehouse(spark, target)
    warehouse.replace(
        {"game_log": read_table(spark, data_dir, "games").select(*GAME_COLUMNS)}
    )
    warehouse.append(
        "game_log", read_table(spark, data_dir, "game_updates").select(*GAME_COLUMNS)
    )
    return warehouse.read("game_log")
