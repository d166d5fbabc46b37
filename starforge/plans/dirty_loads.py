"""Load raw tables that may violate key constraints, rejecting the load or quarantining rows."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from starforge.concurrency import run_in_parallel
from starforge.functions.dates import is_invalid_date
from starforge.operators.frames import literal_frame, union_with_label, union_all
from starforge.operators.keys import get_distinct_members
from starforge.operators.triage import Triage, triage
from starforge.plans.natural import build_natural_star
from starforge.plans.star import build_star, parse_match_dates
from starforge.schemas import Natural, NaturalSource, Star, StarSource, TableSpec
from starforge.scratch import materialize_with_metrics, scratch_scope
from starforge.sinks.load import QUARANTINE, load, load_with_quarantine
from starforge.sinks.warehouse import Warehouse

_NATURAL_SOURCES = {
    "fact_matches": "games",
    "dim_players": "players",
    "dim_clubs": "clubs",
}
_VIOLATION_COLUMNS = ("null_key_rows", "repeated_key_rows", "bad_date_rows")


def refresh_star_if_valid(
    games: DataFrame, clubs: DataFrame, competitions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the star schema only if every table passes validation. No rows are repaired.

    Returns each table's candidate row count, its violation counts and the overall `accepted` flag.
    """
    audits = {
        "fact_match": _count_violations(games, "game_id", is_invalid_date(col("date"))),
        "dim_club": _count_violations(clubs, "club_id", lit(False)),
        "dim_competition": _count_violations(
            competitions, "competition_id", lit(False)
        ),
        "dim_season": _audit_valid_dimension(get_distinct_members(games, "season")),
        "dim_time": _audit_valid_dimension(
            get_distinct_members(parse_match_dates(games), "match_date")
        ),
    }
    report_df, metrics = materialize_with_metrics(
        union_with_label(audits, "table_name"),
        worst=F.max(greatest(*_VIOLATION_COLUMNS)),
    )
    is_valid = metrics["worst"] == 0
    if is_valid:
        with scratch_scope(warehouse.spark):
            load(warehouse, build_star(games, clubs, competitions), Star.TABLES)
    return report_df.withColumn("accepted", lit(is_valid))


def load_star_with_quarantine(
    games: DataFrame, clubs: DataFrame, competitions: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Load valid rows into the surrogate-key star schema and return the row counts.

    Identical rows are deduplicated. The `quarantine` table is overwritten with rows whose ID is
    null or still duplicated, and games with an invalid date.
    """
    with scratch_scope(warehouse.spark):
        triage_results = _triage_sources(
            dict(zip(StarSource.TABLES, (games, clubs, competitions)))
        )
        tables = build_star(**_get_accepted_tables(triage_results))
        return load_with_quarantine(
            warehouse, tables, Star.TABLES, _union_quarantined_rows(triage_results)
        )


def load_natural_with_quarantine(
    games: DataFrame, players: DataFrame, clubs: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load valid rows into the natural-key star schema and reconcile the row counts.

    Rows with over-length text and games missing a date, season or competition are also quarantined.
    Returns each table's loaded, duplicate and quarantined counts, which sum to its source's count.
    """
    with scratch_scope(warehouse.spark):
        raw_tables = dict(zip(NaturalSource.TABLES, (games, players, clubs)))
        triage_results = _triage_sources(
            raw_tables, required_of_games=NaturalSource.DIMENSION_KEYS
        )
        tables = build_natural_star(**_get_accepted_tables(triage_results))
        loaded_counts = load_with_quarantine(
            warehouse, tables, Natural.TABLES, _union_quarantined_rows(triage_results)
        )
    quarantined_counts = dict(
        warehouse.read(QUARANTINE).groupBy("source").count().collect()
    )
    report_rows = []
    for name in tables:
        n_loaded = loaded_counts[name]
        source = _NATURAL_SOURCES.get(name)
        n_quarantined = quarantined_counts.get(source, 0)
        n_duplicates = (
            triage_results[source].source_rows - n_loaded - n_quarantined
            if source
            else 0
        )
        report_rows.append((name, n_loaded, n_duplicates, n_quarantined))
    ddl = "table_name string, row_count bigint, collapsed_rows bigint, quarantined_rows bigint"
    return literal_frame(warehouse.spark, report_rows, ddl)


def _triage_sources(
    raw_tables: Mapping[TableSpec, DataFrame], required_of_games: Sequence[str] = ()
) -> dict[str, Triage]:
    actions = [
        partial(triage, df, spec, required_of_games if spec.name == "games" else ())
        for spec, df in raw_tables.items()
    ]
    spark = next(iter(raw_tables.values())).sparkSession
    return {
        spec.name: result
        for spec, result in zip(raw_tables, run_in_parallel(spark, actions))
    }


def _get_accepted_tables(triage_results: Mapping[str, Triage]) -> dict[str, DataFrame]:
    return {name: result.accepted for name, result in triage_results.items()}


def _union_quarantined_rows(triage_results: Mapping[str, Triage]) -> DataFrame:
    return union_all(result.quarantined for result in triage_results.values())


def _count_violations(df: DataFrame, key: str, has_invalid_date: Column) -> DataFrame:
    key_counts_df = df.groupBy(key).agg(
        count("*").alias("n"), count_if(has_invalid_date).alias("bad")
    )
    n_rows = col("n")
    metrics = {
        "row_count": n_rows,
        "null_key_rows": when(isnull(key), n_rows),
        "repeated_key_rows": when(isnotnull(key) & (n_rows > 1), n_rows),
        "bad_date_rows": col("bad"),
    }
    return key_counts_df.agg(
        *(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def _audit_valid_dimension(dimension_df: DataFrame) -> DataFrame:
    row_count_df = dimension_df.agg(count("*").alias("row_count"))
    return row_count_df.withColumns(dict.fromkeys(_VIOLATION_COLUMNS, lit(0)))
