"""Run the streaming jobs as backfills over a data directory's tables, in several micro-batches.

Feed files, checkpoints and output tables are all stored in `target`, so rerunning a job resumes it.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starforge.plans import star
from starforge.plans.match_store import MatchStore
from starforge.schemas import GAME_COLUMNS, Star
from starforge.session import FILE_LISTING_SETTINGS, session_defaults
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.targets import open_folder
from starforge.sources.files import land_files, decode_file_path, encode_file_path
from starforge.sources.tables import read_table
from starforge.streaming import updates
from starforge.streaming.feed import Feed
from starforge.streaming.ingest import FileIngest
from starforge.streaming.league import LiveLeagueTable
from starforge.streaming.monitor import FeedMonitor

BACKFILL_BATCHES = 3
_UPDATE_FEED_NAME = "update_feed"


def stream_file_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the uploaded CSV files into a labelled match fact table, exactly once per file."""
    warehouse = open_folder(spark, target)
    uploads_df = read_table(spark, data_dir, "upload_files")
    landing_dir = warehouse.path("inbox")
    n_files = land_files(
        uploads_df, landing_dir, encode_file_path(col("file_path"), ".csv")
    )
    ingest = FileIngest(warehouse)
    with session_defaults(spark, FILE_LISTING_SETTINGS):
        ingest.start(
            Feed(landing_dir, math.ceil(n_files / BACKFILL_BATCHES) or 1)
        ).awaitTermination()
    return ingest.read().withColumn(
        "file_path", decode_file_path(col("file_path"), ".csv")
    )


def stream_fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert each game's latest state from a stream of late, duplicate and corrected updates."""
    warehouse = open_folder(spark, target)
    updates.upsert_matches(
        _build_update_feed(data_dir, warehouse), warehouse
    ).awaitTermination()
    store = MatchStore(warehouse)
    store.compact()
    return store.read().select(*GAME_COLUMNS, "result", "delivery_id", "updated_at")


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate game updates, including those redelivered days later."""
    warehouse = open_folder(spark, target)
    updates.drop_redeliveries(
        _build_update_feed(data_dir, warehouse), warehouse
    ).awaitTermination()
    return warehouse.read(updates.DISTINCT_UPDATES)


def stream_ten_minute_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the feed's deliveries, distinct games and late arrivals per ten-minute window."""
    warehouse = open_folder(spark, target)
    monitor = FeedMonitor(warehouse)
    monitor.start(_build_update_feed(data_dir, warehouse)).awaitTermination()
    return monitor.read()


def stream_star_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Look up each delivery's surrogate keys, building the dimension tables if any is missing."""
    warehouse = open_folder(spark, target)
    dimensions = (Star.DIM_TIME, Star.DIM_SEASON)
    if not all(warehouse.is_complete(spec.name) for spec in dimensions):
        warehouse.refresh(
            star.build_match_tables(read_table(spark, data_dir, "games")), dimensions
        )
    updates.look_up_keys(
        _build_update_feed(data_dir, warehouse), warehouse
    ).awaitTermination()
    return warehouse.read(updates.KEYED_UPDATES)


def stream_league_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bootstrap league standings from the games snapshot, then apply the update stream."""
    warehouse = open_folder(spark, target)
    league_table = LiveLeagueTable(warehouse)
    games_df = read_table(spark, data_dir, "games")
    league_table.start(
        _build_update_feed(data_dir, warehouse), games_df
    ).awaitTermination()
    return league_table.read()


def _build_update_feed(data_dir: str, warehouse: FolderWarehouse) -> Feed:
    """Stage the update history as a feed of files, range-partitioned by arrival time.

    The file count scales with the input size. Later calls append only new deliveries, as new files.
    """
    history_df = read_table(warehouse.spark, data_dir, "game_updates")
    files_per_batch = (
        math.ceil(history_df.rdd.getNumPartitions() / BACKFILL_BATCHES) or 1
    )

    def repartition_by_arrival(deliveries_df: DataFrame) -> DataFrame:
        n_files = BACKFILL_BATCHES * files_per_batch
        return deliveries_df.repartitionByRange(n_files, "received_at", "delivery_id")

    if not warehouse.is_complete(_UPDATE_FEED_NAME):
        warehouse.replace({_UPDATE_FEED_NAME: repartition_by_arrival(history_df)})
    elif not (
        new_df := history_df.join(
            warehouse.read(_UPDATE_FEED_NAME), "delivery_id", "left_anti"
        )
    ).isEmpty():
        warehouse.append(_UPDATE_FEED_NAME, repartition_by_arrival(new_df))
    return Feed(warehouse.path(_UPDATE_FEED_NAME), files_per_batch)
