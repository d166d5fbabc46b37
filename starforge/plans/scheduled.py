"""Refresh a stored star schema from successive full exports, keeping the last valid one.

Exports are processed in name order. A valid export overwrites all five tables, and an invalid one
leaves them unchanged. Each export is recorded in the `refresh_log` table after processing, so the
next run, even after an interruption, resumes from the first export missing from the log.

Only export names and counts are collected to the driver, so the collected data scales with the
number of exports, not with their files or rows.
"""

import itertools
import logging
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, left, lit

from starforge.operators.dedupe import latest_per_key
from starforge.operators.frames import literal_frame, union_with_label
from starforge.plans.exports import STAR
from starforge.plans.landing import LandedExports, export_name
from starforge.schemas import Field, Star, table
from starforge.scratch import materialize, scratch_scope
from starforge.sinks.load import Violation, LoadRejected, conform_tables
from starforge.sinks.warehouse import Warehouse
from starforge.sources.files import list_files

log = logging.getLogger(__name__)

_TABLE_NAMES = [spec.name for spec in Star.TABLES]
REFRESH_LOG = table(
    "refresh_log",
    Field("turn", "bigint"),
    Field("export_name"),
    Field("live_export"),
    Field("faults"),
    *(Field(name, "bigint") for name in _TABLE_NAMES),
)


class _LiveExport(NamedTuple):
    """The export currently loaded in the star schema, and the row count of each table."""

    export: str | None = None
    counts: tuple[int, ...] = (0,) * len(_TABLE_NAMES)


def refresh_from_folder(folder: str, warehouse: Warehouse) -> DataFrame:
    """Refresh the star schema from new exports in a landing folder and return `read_log`."""
    with scratch_scope(warehouse.spark):
        return refresh_from_files(list_files(warehouse.spark, folder), warehouse)


def refresh_from_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Like `refresh_from_folder`, for a file list.

    If an export arrives late, those that sort after it are reprocessed, as in a fresh run.
    """
    warehouse.ensure([REFRESH_LOG])
    processed = {
        row.export_name: row for row in _read_latest_log_entries(warehouse).collect()
    }
    names = sorted(
        name for (name,) in files.select(export_name()).distinct().dropna().collect()
    )
    if pending := list(itertools.dropwhile(processed.__contains__, names)):
        live = _LiveExport()
        if earlier := [name for name in processed if name < pending[0]]:
            last_entry = processed[max(earlier)]
            live = _LiveExport(
                last_entry.live_export, tuple(last_entry[name] for name in _TABLE_NAMES)
            )
        next_seq = 1 + max((row.turn for row in processed.values()), default=0)
        with scratch_scope(warehouse.spark):
            exports = LandedExports(
                files.filter(export_name() >= pending[0]), {"star": STAR}
            )
            _process_exports(
                exports, dict(enumerate(pending, next_seq)), live, warehouse
            )
    warehouse.ensure(Star.TABLES)
    return read_log(warehouse)


def read_log(warehouse: Warehouse) -> DataFrame:
    """Return one row per export and table: whether the export was `accepted`, its `faults`, and
    the `live_export` and `row_count` after it was processed."""
    entries = _read_latest_log_entries(warehouse).withColumn(
        "accepted", isnull("faults")
    )
    id_cols = ["export_name", "accepted", "live_export", "faults"]
    return entries.unpivot(id_cols, _TABLE_NAMES, "table_name", "row_count").select(
        "export_name", "table_name", "accepted", "live_export", "row_count", "faults"
    )


def _read_latest_log_entries(warehouse: Warehouse) -> DataFrame:
    return latest_per_key(warehouse.read(REFRESH_LOG.name), "export_name", col("turn"))


def _process_exports(
    exports: LandedExports,
    names_by_seq: dict[int, str],
    live: _LiveExport,
    warehouse: Warehouse,
) -> None:
    violations, entries = defaultdict(list), []
    for row in (
        exports.faults().withColumn("example", left("example", lit(200))).collect()
    ):
        kind = ": ".join(filter(None, [row.column_name, row.fault]))
        violation = Violation(
            row.table_name or "archives", kind, row.n_faults, row.example
        )
        violations[row.export_name].append(violation)
    for seq, name in names_by_seq.items():
        error_message = (
            str(LoadRejected(violations[name])) if violations[name] else None
        )
        if error_message:
            log.error("%s: %s", name, error_message)
        else:
            live = _LiveExport(name, _replace_star(exports, name, warehouse))
        entries.append((seq, name, live.export, error_message, *live.counts))
        # A rejected export changes no tables, so its log entry can be buffered until the next write.
        if not error_message or seq + 1 not in names_by_seq:
            entries_df = literal_frame(warehouse.spark, entries, REFRESH_LOG.ddl)
            warehouse.append(REFRESH_LOG.name, entries_df)
            entries = []


def _replace_star(
    exports: LandedExports, name: str, warehouse: Warehouse
) -> tuple[int, ...]:
    """Overwrite the star schema from an already validated export and return the row counts."""
    with scratch_scope(warehouse.spark):
        sources = {spec.name: exports.typed(name, spec) for spec in STAR.sources}
        tables = STAR.build(**sources | {"games": materialize(sources["games"])})
        warehouse.refresh(conform_tables(tables, STAR.tables), STAR.tables)
    stored = {name: df.select() for name, df in warehouse.read_all(STAR.tables).items()}
    counts = dict(
        union_with_label(stored, "table_name").groupBy("table_name").count().collect()
    )
    return tuple(counts.get(name, 0) for name in _TABLE_NAMES)
