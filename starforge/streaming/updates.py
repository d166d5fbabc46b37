"""Streaming jobs for game updates: deduplication, dimension key lookup and upsert."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.streaming import StreamingQuery

from starforge.concurrency import run_in_parallel
from starforge.functions.dates import is_invalid_date, to_day
from starforge.operators.keys import lookup_dimension_key
from starforge.operators.triage import QUARANTINE_DDL
from starforge.plans.match_store import MatchStore
from starforge.plans.updates import refused_updates
from starforge.schemas import GAME_COLUMNS
from starforge.scratch import scratch_scope
from starforge.sinks.folder import FolderWarehouse
from starforge.streaming.feed import BatchLog, Feed

DISTINCT_UPDATES = "distinct_updates"
KEYED_UPDATES = "keyed_updates"
REFUSED_UPDATES = "refused_updates"


def drop_redeliveries(feed: Feed, warehouse: FolderWarehouse) -> StreamingQuery:
    """Append updates to `distinct_updates`, dropping duplicates no matter how late they arrive."""
    dedup_keys = [*GAME_COLUMNS, "updated_at"]
    deliveries_df = feed.updates(warehouse.spark).select(*dedup_keys, "delivery_id")
    return _append(
        deliveries_df.dropDuplicates(dedup_keys), feed, warehouse, DISTINCT_UPDATES
    )


def look_up_keys(feed: Feed, warehouse: FolderWarehouse) -> StreamingQuery:
    """Append each delivery to `keyed_updates` with its time and season surrogate keys.

    A delivery is `unresolved` if either dimension has no matching row. The dimension tables are
    read as of query start.
    """
    updates_df = feed.updates(warehouse.spark).withColumn(
        "match_date", to_day(col("date"))
    )
    keyed_df = lookup_dimension_key(
        updates_df, warehouse.read("dim_time"), "match_date", "date_id"
    )
    keyed_df = lookup_dimension_key(
        keyed_df, warehouse.read("dim_season"), "season", "season_id"
    ).select(
        "delivery_id",
        col("game_id").alias("match_id"),
        when(~is_invalid_date(col("date")), col("date_id")).alias("date_id"),
        "season_id",
    )
    flagged_df = keyed_df.withColumn(
        "unresolved", isnull("date_id") | isnull("season_id")
    )
    return _append(flagged_df, feed, warehouse, KEYED_UPDATES)


def upsert_matches(feed: Feed, warehouse: FolderWarehouse) -> StreamingQuery:
    """Upsert each micro-batch into `MatchStore`, quarantining invalid rows in `refused_updates`."""
    store = MatchStore(warehouse)
    quarantine = BatchLog(warehouse, REFUSED_UPDATES, QUARANTINE_DDL)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            lambda: store.merge(batch_df),
            lambda: quarantine.add(refused_updates(batch_df), batch_id),
        ]
        run_in_parallel(warehouse.spark, writes)
        if store.needs_compaction():
            with scratch_scope(warehouse.spark):
                store.compact()

    writer = feed.updates(warehouse.spark).writeStream.foreachBatch(upsert_batch)
    return feed.start(writer, warehouse, "matches")


def _append(
    df: DataFrame, feed: Feed, warehouse: FolderWarehouse, name: str
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", warehouse.path(name))
    return feed.start(writer, warehouse, name)
