"""Parquet tables that support incremental updates and recovery from a crash at any point."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starforge.operators.frames import empty_frame
from starforge.sinks.folder import FolderWarehouse
from starforge.storage import Location, ManagedFolder

# Parquet skips data by page, so a lookup on the clustering column reads this many rows per match.
PAGE_ROWS = 2_000
# Markers for pending operations that the next writer can recover.
_PUBLISHING = "publishing "
_CLEARING = "clearing"
_SWAPPING = "swapping partitions"


class IncrementalTable:
    """A folder warehouse table with a declared schema, optionally partitioned by one column.

    Values of the `partition` column must be non-null and valid as directory names. Within each
    partition, files and rows are sorted by `cluster_by` so that filters on it can skip data.
    """

    def __init__(
        self,
        warehouse: FolderWarehouse,
        name: str,
        ddl: str,
        partition: str | None = None,
        cluster_by: str | None = None,
    ):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._name = name
        self._ddl = ddl
        self._partition = partition
        self._order = (
            [name for name in (partition, cluster_by) if name] if cluster_by else []
        )
        self.path = warehouse.path(name)
        self.columns = StructType.fromDDL(ddl).names

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has never been written."""
        self._warehouse.require_settled(self._name)
        if not self._warehouse.exists(self._name):
            return empty_frame(self._spark, self._ddl)
        return (
            self._spark.read.schema(self._ddl).parquet(self.path).select(*self.columns)
        )

    def read_for_change(self) -> DataFrame:
        """Recover an interrupted write, then read the table. Only for the table's single writer."""
        marker = self._warehouse.pending(self._name)
        if marker.startswith(_PUBLISHING):
            self._publish(marker.removeprefix(_PUBLISHING))
        elif marker == _CLEARING:
            self.clear()
        elif marker == _SWAPPING:
            self._restore_partitions()
        return self.read()

    def size(self) -> tuple[int, int]:
        """Return the table's file count and total size in bytes."""
        return Location(self._spark, self.path).size()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, which must not be derived from this table."""
        with self._warehouse.changing([self._name]):
            self._write(self._grouped(df), "overwrite")

    def clear(self) -> None:
        """Remove all data files by overwriting the table with an empty partitioned write."""
        if self._warehouse.exists(self._name) or self._warehouse.pending(self._name):
            with self._warehouse.changing([self._name], _CLEARING):
                empty_df = empty_frame(self._spark, self._ddl)
                self._write(empty_df, "overwrite", partition=self.columns[0])

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._write(df, "append")

    def put(self, df: DataFrame) -> None:
        """Idempotently overwrite the partitions present in `df`, read from another source."""
        self._write(df, "overwrite", "dynamic")

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with a DataFrame derived from it.

        The new data is staged first, so a crash cannot lose both the old and the new version.
        """
        staging_dir = ManagedFolder(
            self._spark, f"{self._warehouse.root}/_staging", self._name
        )
        try:
            df.select(*self.columns).write.parquet(staging_dir.uri, "append")
        except Exception:
            staging_dir.remove()
            raise
        self._publish(staging_dir.uri)
        staging_dir.remove()

    def rewrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, which is derived from this table.

        Spark writes the data once to a staging directory, then swaps partitions one at a time.
        After a crash each partition is either old or new, so the caller must be able to reprocess
        any of them. Requires a file system with atomic directory renames.
        """
        with self._warehouse.changing([self._name], _SWAPPING):
            self.put(self._grouped(df))

    def _restore_partitions(self) -> None:
        """Restore partitions that an interrupted swap left only in Spark's staging directory."""
        with self._warehouse.changing([self._name], _SWAPPING):
            for staging_dir in Location(self._spark, self.path).children():
                if not staging_dir.name.startswith(".spark-staging-"):
                    continue
                if Location(self._spark, f"{staging_dir.uri}/_temporary").exists():
                    continue
                for staged in staging_dir.children():
                    target = Location(self._spark, f"{self.path}/{staged.name}")
                    if (
                        staged.name.startswith(f"{self._partition}=")
                        and not target.exists()
                    ):
                        staged.move_to(target)

    def _publish(self, staging_path: str) -> None:
        df = self._spark.read.schema(self._ddl).parquet(staging_path)
        with self._warehouse.changing([self._name], _PUBLISHING + staging_path):
            self._write(self._grouped(df), "overwrite")

    def _grouped(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to reduce the number of output files per partition.

        Unlike hash partitioning, range partitioning and rebalancing can split a large partition.
        """
        if self._order:
            return df.repartitionByRange(*self._order)
        return df.hint("rebalance", self._partition) if self._partition else df

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        partition: str | None = None,
    ) -> None:
        df = df.select(*self.columns)
        writer = df.write
        if self._order:
            writer = df.sortWithinPartitions(*self._order).write
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self.path, mode, partition or self._partition)
