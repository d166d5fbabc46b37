"""Warehouse jobs that run on the tables in a data directory.

Jobs write their tables and reports to `target`, or do a dry run in scratch space if no target is
given. Their results are read back from that location.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)

from starforge.concurrency import run_in_parallel
from starforge.functions.results import total_goals
from starforge.operators.conform import Conformance
from starforge.operators.frames import empty_frame
from starforge.operators.joins import null_safe_join
from starforge.operators.keys import get_distinct_members
from starforge.operators.triage import triage
from starforge.plans import dimensions, dirty_loads, natural, scheduled, star
from starforge.plans.history import ClubNameHistory, CompetitionHistory
from starforge.plans.match_store import MatchStore, season_folder
from starforge.plans.refresh import refresh_matches
from starforge.schemas import (
    GAME_COLUMNS,
    Natural,
    NaturalSource,
    Star,
    StarSource,
    TableSpec,
)
from starforge.scratch import materialize
from starforge.sinks.jdbc import Database, JdbcWarehouse
from starforge.sinks.load import LoadRejected, row_counts_to_df
from starforge.sinks.targets import open_folder, open_warehouse
from starforge.sinks.warehouse import Warehouse
from starforge.sources.files import (
    flatten_file_path,
    land_in_scratch,
    land_and_list_files,
)
from starforge.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

ExportLoad = Callable[..., dict[str, int]]


def star_dim_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the season dimension with consecutive surrogate keys in season order."""
    return star.dim_season(read_table(spark, data_dir, "games"))


def star_dim_time(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the match date dimension with consecutive surrogate keys and calendar attributes."""
    return _run_builder(
        "star_dim_time", star.dim_time, star.GAME_DATES, spark, data_dir, target, strict
    )


def star_dim_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the club dimension with trimmed names."""
    return star.dim_club(read_table(spark, data_dir, "clubs"))


def star_dim_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the competition dimension from the `competitions` source table."""
    return star.dim_competition(read_table(spark, data_dir, "competitions"))


def star_fact_match(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the match fact table, replacing date and season with their surrogate keys."""

    def build_fact(games: DataFrame, strict: bool) -> DataFrame:
        return star.build_match_tables(games, strict)["fact_match"]

    return _run_builder(
        "star_fact_match", build_fact, StarSource.GAMES, spark, data_dir, target, strict
    )


def natural_dim_time(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the time dimension with the match date as its natural key."""
    spec = NaturalSource.GAMES.only("date")
    return _run_builder(
        "natural_dim_time", natural.dim_time, spec, spark, data_dir, target, strict
    )


def natural_dim_season(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the season dimension with the season as its natural key."""
    spec = NaturalSource.GAMES.only("season")
    return _run_builder(
        "natural_dim_season", natural.dim_season, spec, spark, data_dir, target
    )


def natural_dim_players(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the player dimension."""
    spec = NaturalSource.PLAYERS
    return _run_builder(
        "natural_dim_players", natural.dim_players, spec, spark, data_dir, target
    )


def natural_dim_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the club dimension with market value and squad size."""
    return natural.dim_clubs(read_table(spark, data_dir, "clubs"), strict=True)


def natural_dim_competitions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the competition dimension from the ids in `games`, with a placeholder name."""
    spec = NaturalSource.GAMES.only("competition_id")
    job_name = "natural_dim_competitions"
    return _run_builder(
        job_name, natural.dim_competitions, spec, spark, data_dir, target
    )


def natural_fact_matches(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Build the match fact table with natural keys and result labels."""
    job_name = "natural_fact_matches"
    spec = NaturalSource.GAMES
    return _run_builder(
        job_name, natural.fact_matches, spec, spark, data_dir, target, strict
    )


def scheduled_star_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh one star schema from the landed exports in order and return its state after each."""
    files = land_and_list_files(read_table(spark, data_dir, "landed_exports"))
    return scheduled.refresh_from_files(files, open_warehouse(spark, target)).drop(
        "faults"
    )


def full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the fact, time and season tables from games and updates; return the stored fact."""
    warehouse = open_warehouse(spark, target)
    games = triage(read_table(spark, data_dir, "games"), StarSource.GAMES)
    refresh_matches(games, warehouse, read_table(spark, data_dir, "game_updates"))
    return warehouse.read("fact_match")


def star_refresh_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the star schema only if the sources are valid; report violations per table."""
    sources = read_tables(spark, data_dir, "games", "clubs", "competitions")
    return dirty_loads.refresh_star_if_valid(
        **sources, warehouse=open_warehouse(spark, target)
    )


def star_load_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the surrogate-key star schema from dirty sources and return the stored matches."""
    warehouse = open_warehouse(spark, target)
    sources = read_tables(spark, data_dir, "games", "clubs", "competitions")
    dirty_loads.load_star_with_quarantine(**sources, warehouse=warehouse)
    matches = star.denormalize_matches(warehouse.read_all(Star.TABLES))
    return matches.drop("year", "month", "day", "day_of_week")


def load_row_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the surrogate-key star schema from dirty sources and return each table's row count."""
    sources = read_tables(spark, data_dir, "games", "clubs", "competitions")
    warehouse = open_warehouse(spark, target)
    counts = dirty_loads.load_star_with_quarantine(**sources, warehouse=warehouse)
    return row_counts_to_df(spark, counts)


def natural_load_with_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the natural-key star schema from dirty sources and return a row count reconciliation."""
    sources = read_tables(spark, data_dir, "games", "players", "clubs")
    warehouse = open_warehouse(spark, target)
    return dirty_loads.load_natural_with_quarantine(**sources, warehouse=warehouse)


def fact_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the exported games, upsert the updates and return each game with its merge action."""
    store = MatchStore(open_folder(spark, target))
    store.load(read_table(spark, data_dir, "games"))
    store.upsert(read_table(spark, data_dir, "game_updates"))
    return store.read().select(*GAME_COLUMNS, "result", "action")


def season_partition_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the games partitioned by season, merge the updates and summarize changes per season."""
    store = MatchStore(open_folder(spark, target))
    store.load(read_table(spark, data_dir, "games"))
    before = materialize(_aggregate_season_totals(store.read()))
    rewritten = store.apply(read_table(spark, data_dir, "game_updates"))
    join_condition = season_folder(col("season")) == col("season_folder")
    # Partitions that were not rewritten have the same files, so reuse their earlier totals.
    is_unchanged = isnull("season_folder")
    baseline = before.join(rewritten, join_condition, "left").select(
        "season",
        col("rows").alias("rows_before"),
        when(is_unchanged, col("rows")).alias("rows_after"),
        when(is_unchanged, col("goals")).alias("goals_after"),
        (~is_unchanged).alias("rewritten"),
    )
    recomputed = _aggregate_season_totals(store.read_folders(rewritten)).withColumn(
        "rewritten", lit(True)
    )
    after = recomputed.withColumnsRenamed(
        {"rows": "rows_after", "goals": "goals_after"}
    )
    metric_cols = ("rows_before", "rows_after", "goals_after")
    sums = (zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    return (
        baseline.unionByName(after, allowMissingColumns=True)
        .groupBy("season")
        .agg(*sums, F.max("rewritten").alias("rewritten"))
    )


def stable_dimension_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign surrogate keys to the games' dates and seasons, then append new ones from updates."""
    warehouse = open_warehouse(spark, target)
    games = read_table(spark, data_dir, "games")
    dimensions.extend_dimensions(games, warehouse)
    dimensions.extend_dimensions(read_table(spark, data_dir, "game_updates"), warehouse)

    def list_members(
        spec: TableSpec, exported: DataFrame, member_col: str
    ) -> DataFrame:
        existing = get_distinct_members(exported, member_col).withColumn(
            "exported", lit(True)
        )
        return null_safe_join(warehouse.read(spec.name), existing, [member_col]).select(
            lit(spec.name).alias("dimension"),
            col(spec.key).alias("member_id"),
            col(member_col).cast("string").alias("member"),
            isnull("exported").alias("is_new"),
        )

    date_members = list_members(
        Star.DIM_TIME, star.parse_match_dates(games), "match_date"
    )
    return date_members.unionByName(list_members(Star.DIM_SEASON, games, "season"))


def inferred_club_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the club dimension, adding inferred members for clubs that only appear in games."""
    warehouse = open_warehouse(spark, target)
    dimensions.overwrite_club_members(read_table(spark, data_dir, "clubs"), warehouse)
    dimensions.infer_club_members(read_table(spark, data_dir, "games"), warehouse)
    return warehouse.read(dimensions.CLUB_MEMBERS)


def dim_clubs_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the club snapshots and return each club's latest state (SCD Type 1)."""
    clubs = dimensions.CurrentClubs(open_folder(spark, target))
    for batch in _split_backlog_and_latest(
        read_table(spark, data_dir, "club_snapshots")
    ):
        clubs.merge(batch)
    return clubs.read()


def club_name_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of club names, with their validity periods."""
    history = ClubNameHistory(open_folder(spark, target))
    for batch in _split_backlog_and_latest(
        read_table(spark, data_dir, "club_snapshots")
    ):
        history.merge(batch)
    return history.read()


def competition_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 competition history, closing a version on change or removal."""
    history = CompetitionHistory(open_folder(spark, target))
    for batch in _split_backlog_and_latest(
        read_table(spark, data_dir, "competition_snapshots")
    ):
        history.merge(batch)
    return history.read()


def _run_builder(
    job_name: str,
    builder: Callable[[DataFrame, bool], DataFrame],
    spec: TableSpec,
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    strict: bool = False,
) -> DataFrame:
    """Run a builder on its source table. Values that violate `spec` go to `refused_<job_name>`,
    each with its row's id and, since that may be null, the row's declared columns as JSON.
    """
    source_df = read_table(spark, data_dir, spec.name)
    warehouse = open_warehouse(spark, target)
    columns = GAME_COLUMNS if spec.name == "games" else spec.columns
    failures = Conformance(source_df, spec).failures(*columns)
    record = to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("record")
    rejected = failures.select(columns[0], "column_name", "raw_value", "reason", record)
    tasks = [
        lambda: builder(source_df, strict),
        lambda: warehouse.report(f"refused_{job_name}", rejected),
    ]
    return run_in_parallel(spark, tasks)[0]


def _stage_export_folder(
    spark: SparkSession, data_dir: str, sources: Sequence[TableSpec]
) -> str:
    """Stage the given sources' files from `export_files`, with one folder per source."""
    files = read_table(spark, data_dir, "export_files")
    source_files = files.filter(col("dataset").isin([spec.name for spec in sources]))
    return land_in_scratch(
        source_files,
        concat_ws("/", "dataset", flatten_file_path(col("file_path"), ".csv")),
    )


def _try_load(load_fn: ExportLoad, folder: str, warehouse: Warehouse) -> dict[str, int]:
    try:
        return load_fn(folder, warehouse, require_sources=False)
    except LoadRejected as exc:
        log.error("%s", exc)
        return {}


def _load_and_read_tables(
    load_fn: ExportLoad, folder: str, warehouse: Warehouse, specs: Sequence[TableSpec]
) -> dict[str, DataFrame]:
    if _try_load(load_fn, folder, warehouse):
        return warehouse.read_all(specs)
    return {spec.name: empty_frame(warehouse.spark, spec.ddl) for spec in specs}


def _aggregate_season_totals(games: DataFrame) -> DataFrame:
    goals = total_goals(col("home_club_goals"), col("away_club_goals"))
    return games.groupBy("season").agg(
        count("*").alias("rows"), F.sum(goals).alias("goals")
    )


def _split_backlog_and_latest(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split snapshots into one backlog batch and the latest, to simulate an incremental load."""
    is_latest = col("snapshot_date") == snapshots.agg(F.max("snapshot_date")).first()[0]
    return snapshots.filter(~is_latest), snapshots.filter(is_latest)
