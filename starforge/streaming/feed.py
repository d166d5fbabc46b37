"""File stream sources, query startup and checkpointing, and an idempotent micro-batch sink."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from starforge.schemas import GAME_UPDATES_DDL
from starforge.session import session_defaults
from starforge.sinks.folder import FolderWarehouse
from starforge.sinks.incremental import IncrementalTable
from starforge.sources.files import describe
from starforge.storage import Location

_BINARY_FILE_DDL = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# State is never evicted, so keep it off-heap. An existing checkpoint keeps its original provider.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A streaming source directory. Files must be fully written when they appear.

    Each micro-batch reads at most `files_per_batch` files. With a trigger `interval` such as
    `10 minutes` the query keeps running; without one it processes the available files and stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    def updates(self, spark: SparkSession) -> DataFrame:
        """Read the directory's Parquet files as a stream of game updates."""
        return self._reader(spark).schema(GAME_UPDATES_DDL).parquet(self.folder)

    def files(self, spark: SparkSession, glob_pattern: str) -> DataFrame:
        """Return a streaming listing of the files that match `glob_pattern`."""
        root = Location(spark, self.folder).uri
        reader = self._reader(spark).option("pathGlobFilter", glob_pattern)
        return describe(reader.load(root, "binaryFile", _BINARY_FILE_DDL), root)

    def start(
        self, writer: DataStreamWriter, warehouse: FolderWarehouse, name: str
    ) -> StreamingQuery:
        """Start a streaming query, resuming from its checkpoint in the warehouse if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with session_defaults(warehouse.spark, ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger).start(
                checkpointLocation=get_checkpoint_path(warehouse, name)
            )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        # With the default maxFileAge, Spark ignores files over a week older than the newest one.
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge="36500d",
            recursiveFileLookup=True,
        )


class BatchLog(IncrementalTable):
    """A table partitioned by micro-batch ID, so a replayed batch overwrites its own partition."""

    def __init__(
        self,
        warehouse: FolderWarehouse,
        name: str,
        ddl: str,
        cluster_by: str | None = None,
    ):
        super().__init__(
            warehouse, name, f"{ddl}, batch_id bigint", "batch_id", cluster_by
        )

    def start_with(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the whole table with a single batch."""
        self.replace(df.withColumn("batch_id", lit(batch_id)))

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to its partition."""
        self.put(df.withColumn("batch_id", lit(batch_id)))


def get_checkpoint_path(warehouse: FolderWarehouse, name: str) -> str:
    """Return the checkpoint location of the query that maintains the table `name`."""
    return f"{warehouse.root}/_checkpoints/{name}"
