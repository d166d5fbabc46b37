"""Ingest games CSV files into a labelled match fact table as they arrive, exactly once per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, to_json, when
from pyspark.sql.streaming import StreamingQuery

from starforge.concurrency import run_in_parallel
from starforge.operators.conform import Conformance
from starforge.plans.natural import with_result
from starforge.schemas import Natural, NaturalSource
from starforge.scratch import scratch_scope
from starforge.sinks.folder import FolderWarehouse
from starforge.sources.csv import scan_csv
from starforge.sources.files import list_files
from starforge.sources.tasks.csv_blocks import MISSING_COLUMNS
from starforge.streaming.feed import BatchLog, Feed

_PATTERN = "*.csv"
_SKIPPED_BATCH_ID = -1


class FileIngest:
    """Maintains `ingested_matches`, and `ingest_quarantine` for rejected files and records."""

    def __init__(self, warehouse: FolderWarehouse):
        self._warehouse = warehouse
        self.matches = BatchLog(
            warehouse,
            "ingested_matches",
            f"file_path string, {Natural.FACT_MATCHES.ddl}",
        )
        self.quarantine = BatchLog(
            warehouse,
            "ingest_quarantine",
            "file_path string, reason string, record string",
        )

    def read(self) -> DataFrame:
        """Return the ingested records with their source file paths."""
        return self.matches.read().drop("batch_id")

    def start(self, feed: Feed) -> StreamingQuery:
        """Ingest new CSV files. A malformed file is rejected in full without failing the query."""
        self.report_passed_over(feed)
        writer = feed.files(self._warehouse.spark, _PATTERN).writeStream.foreachBatch(
            self.add
        )
        return feed.start(writer, self._warehouse, "ingested_matches")

    def add(self, files_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch of files once, write the valid records and quarantine the rest."""
        spark = self._warehouse.spark
        columns = NaturalSource.GAMES.columns
        with scratch_scope(spark):
            scan = scan_csv(files_df, columns)
            conformance = Conformance(scan.records, NaturalSource.GAMES)
            record_json = to_json(struct(*columns)).alias("record")
            invalid_df = conformance.refused().select(
                "file_path", "reason", record_json
            )
            rejected_df = invalid_df.unionByName(scan.refused, allowMissingColumns=True)
            writes = [
                lambda: self.matches.add(
                    with_result(conformance.accepted("file_path")), batch_id
                ),
                lambda: self.quarantine.add(rejected_df, batch_id),
            ]
            run_in_parallel(spark, writes)

    def report_passed_over(self, feed: Feed) -> None:
        """Quarantine empty and hidden files, which Spark's file stream source silently skips.

        This lists the whole directory, so it runs at startup rather than in every micro-batch.
        """
        spark = self._warehouse.spark
        columns = NaturalSource.GAMES.columns
        reason = when(col("length") == 0, MISSING_COLUMNS + ",".join(columns)).when(
            col("file_path").rlike("(^|/)[._]"),
            "hidden: a name starts with a dot or underscore",
        )
        with scratch_scope(spark):
            files_df = list_files(spark, feed.folder, _PATTERN)
            flagged_df = files_df.withColumns(
                {"reason": reason, "record": lit(None).cast("string")}
            )
            self.quarantine.add(
                flagged_df.filter(isnotnull("reason")), _SKIPPED_BATCH_ID
            )
