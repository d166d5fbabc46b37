"""Monitor the update feed's volume, distinct games and late arrivals in ten-minute windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    floor,
    isnull,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from starforge.scratch import materialize_with_metrics, scratch_scope
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.incremental import IncrementalTable
from starforge.streaming.feed import Feed

WINDOW_MICROS = 10 * 60 * 10**6
# The table is partitioned into 30-day periods, and only affected partitions are rewritten.
PERIOD_SECONDS = 30 * 24 * 60 * 60

_DDL = (
    "window_start timestamp, n_deliveries bigint, n_games bigint, n_late bigint, "
    "last_received_at timestamp, period bigint"
)


def compute_window_counts(updates_df: DataFrame) -> DataFrame:
    """Aggregate streaming or batch updates into tumbling windows on `updated_at`.

    Streaming queries don't support distinct aggregates, so games are first deduplicated per
    window, then unioned with the deliveries and counted in the same aggregation.
    """
    event_micros = unix_micros("updated_at")
    window_start = timestamp_micros(
        event_micros - pmod(event_micros, lit(WINDOW_MICROS))
    )
    windowed_df = updates_df.filter(event_micros.isNotNull()).withColumn(
        "window_start", window_start
    )
    is_late = unix_micros("received_at") - event_micros > WINDOW_MICROS
    deliveries_df = windowed_df.select(
        "window_start", "received_at", is_late.alias("is_late")
    )
    distinct_games_df = (
        windowed_df.select("window_start", "game_id").dropna().dropDuplicates()
    )
    return (
        deliveries_df.unionByName(distinct_games_df, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            count_if(isnull("game_id")).alias("n_deliveries"),
            count("game_id").alias("n_games"),
            count_if("is_late").alias("n_late"),
            F.max("received_at").alias("last_received_at"),
        )
    )


class FeedMonitor:
    """Maintains the table `feed_windows`."""

    def __init__(self, warehouse: FolderWarehouse):
        self._warehouse = warehouse
        self._table = IncrementalTable(warehouse, "feed_windows", _DDL, "period")

    def read(self) -> DataFrame:
        """Return the metrics for every window with at least one delivery."""
        return self._table.read().drop("period")

    def start(self, feed: Feed) -> StreamingQuery:
        """Start aggregating the feed, upserting the windows updated by each micro-batch."""
        counts_writer = compute_window_counts(
            feed.updates(self._warehouse.spark)
        ).writeStream
        writer = counts_writer.outputMode("update").foreachBatch(
            lambda df, _: self.store(df)
        )
        return feed.start(writer, self._warehouse, "feed_windows")

    def store(self, windows_df: DataFrame) -> None:
        """Upsert window metrics. Rows hold totals rather than deltas, so replays are idempotent."""
        period = floor(unix_seconds("window_start") / PERIOD_SECONDS)
        with scratch_scope(self._warehouse.spark):
            updated_df, metrics = materialize_with_metrics(
                windows_df.withColumn("period", period), periods=collect_set("period")
            )
            existing_df = self._table.read_for_change().filter(
                col("period").isin(metrics["periods"])
            )
            unchanged_df = existing_df.join(
                updated_df.select("window_start"), "window_start", "left_anti"
            )
            self._table.rewrite_partitions(unchanged_df.unionByName(updated_df))
