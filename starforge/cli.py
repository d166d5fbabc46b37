"""Command-line interface for loading exports and running streaming jobs and queries."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starforge.plans import exports, landing, scheduled
from starforge.session import FILE_LISTING_SETTINGS, build_session, session_defaults
from starforge.sinks.load import LoadRejected
from starforge.sinks.targets import open_folder, open_warehouse
from starforge.sources.archives import unpack_archives
from starforge.sources.files import list_files
from starforge.streaming import updates
from starforge.streaming.feed import Feed
from starforge.streaming.ingest import FileIngest
from starforge.streaming.league import LiveLeagueTable
from starforge.streaming.monitor import FeedMonitor

log = logging.getLogger(__name__)

QUERY_PACKAGES = (
    "plans",
    "sources",
    "sinks",
    "quality",
    "reports",
    "ratings",
    "forecasts",
    "streaming",
    "operators",
    "functions",
)
LOADS = {
    "star": exports.load_star,
    "star-from-archives": exports.load_star_from_archives,
    "star-from-unpacked": partial(exports.load_star, unpacked=True),
    "natural": exports.load_natural,
    "natural-from-archives": partial(exports.load_archives, exports.NATURAL),
    "natural-from-unpacked": partial(exports.load_natural, unpacked=True),
}
FEED_JOBS = {
    "ingest-files": lambda feed, warehouse: FileIngest(warehouse).start(feed),
    "upsert-matches": updates.upsert_matches,
    "drop-redeliveries": updates.drop_redeliveries,
    "look-up-keys": updates.look_up_keys,
    "monitor": lambda feed, warehouse: FeedMonitor(warehouse).start(feed),
}
LEAGUE_JOB = "league-table"
TARGET_HELP = (
    "a folder, catalog:<database>, or postgres for the database in the environment"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code, which is 1 if a load was rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    try:
        options.command(options)
    except LoadRejected as exc:
        log.error("%s", exc)
        return 1
    return 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        importlib.import_module(f"starforge.{name}.queries") for name in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starforge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler, fail=subparser.error)
        return subparser

    load = add_command("load", _load)
    load.add_argument("model", choices=LOADS)
    load.add_argument("source", help="the folder of CSV files or ZIP archives")
    load.add_argument("target", help=TARGET_HELP)
    load.add_argument(
        "--date-format", help="a pattern such as dd/MM/yyyy, if dates aren't ISO"
    )

    check = add_command("check", _check)
    check.add_argument("exports", help="the landing folder, with one folder per export")
    check.add_argument(
        "--output", help="a new folder for the faults; without it, show them"
    )

    refresh = add_command("refresh", _refresh)
    refresh.add_argument(
        "exports", help="the landing folder, with one folder per export"
    )
    refresh.add_argument("target", help=TARGET_HELP)

    unpack = add_command("unpack", _unpack)
    unpack.add_argument("source", help="the folder of ZIP archives")
    unpack.add_argument("landing", help="the folder for their CSV members")

    follow = add_command("follow", _follow)
    follow.add_argument("job", choices=[*FEED_JOBS, LEAGUE_JOB])
    follow.add_argument("feed", help="the folder in which files arrive")
    follow.add_argument("target", help="the folder for the job's tables and progress")
    follow.add_argument(
        "--interval", help="such as '10 minutes'; without it, catch up and stop"
    )
    follow.add_argument("--files-per-batch", type=int, default=Feed.files_per_batch)
    follow.add_argument(
        "--games", help=f"the Parquet table of games that {LEAGUE_JOB} starts from"
    )

    run = add_command("run", _run)
    run.add_argument(
        "query",
        choices=discover_queries(),
        metavar="query",
        help="see the list command",
    )
    run.add_argument("data_dir", help="the folder of source tables")
    run.add_argument(
        "--target", help=f"where to keep what the query stores: {TARGET_HELP}"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail on a value that would be refused"
    )
    run.add_argument(
        "--output", help="a new folder for the result; without it, show some rows"
    )

    add_command("list", _list)
    return parser


def _load(options: argparse.Namespace) -> None:
    """Atomically load a full export into a warehouse."""
    warehouse = open_warehouse(_get_or_create_session(), options.target)
    counts = LOADS[options.model](options.source, warehouse, options.date_format)
    for name, count in counts.items():
        print(f"{name}\t{count}")


def _check(options: argparse.Namespace) -> None:
    """Validate the exports in a landing folder against both data models and list the errors."""
    _write_or_show(
        landing.find_faults(_get_or_create_session(), options.exports),
        options.output,
        rows_shown=1000,
    )


def _refresh(options: argparse.Namespace) -> None:
    """Refresh a star schema from new exports in a landing folder, keeping the latest valid one."""
    warehouse = open_warehouse(_get_or_create_session(), options.target)
    results_df = scheduled.refresh_from_folder(options.exports, warehouse)
    results_df.drop("faults").orderBy(results_df.export_name.desc(), "table_name").show(
        truncate=False
    )


def _unpack(options: argparse.Namespace) -> None:
    """Extract CSV files from ZIP archives, skipping those already extracted."""
    unpacked = unpack_archives(
        list_files(_get_or_create_session(), options.source, "*.zip"), options.landing
    )
    print(f"{unpacked.records.count()} files are in {options.landing}")
    for archive in unpacked.refused.toLocalIterator():
        log.warning("%s is %s", archive.file_path, archive.reason)


def _follow(options: argparse.Namespace) -> None:
    """Start or resume a streaming job on a folder."""
    if options.job == LEAGUE_JOB and not options.games:
        options.fail(f"{LEAGUE_JOB} needs --games")
    spark = _get_or_create_session()
    feed = Feed(options.feed, options.files_per_batch, options.interval)
    warehouse = open_folder(spark, options.target)
    with session_defaults(spark, FILE_LISTING_SETTINGS):
        if options.job == LEAGUE_JOB:
            query = LiveLeagueTable(warehouse).start(
                feed, spark.read.parquet(options.games)
            )
        else:
            query = FEED_JOBS[options.job](feed, warehouse)
        query.awaitTermination()


def _run(options: argparse.Namespace) -> None:
    """Run a query on a folder of source tables."""
    query = discover_queries()[options.query]
    kwargs = {
        name: value
        for name in ("target", "strict")
        if (value := getattr(options, name))
    }
    for name in kwargs.keys() - inspect.signature(query).parameters.keys():
        options.fail(f"{options.query} doesn't take --{name}")
    _write_or_show(
        query(_get_or_create_session(), options.data_dir, **kwargs), options.output
    )


def _write_or_show(
    df: DataFrame, output_path: str | None, rows_shown: int = 20
) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(rows_shown, truncate=False)


def _list(options: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()
