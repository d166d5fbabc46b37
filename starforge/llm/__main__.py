"""Run a corpus operator on the tables in a data folder."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from starforge.llm import queries
from starforge.session import build_session

QUERIES = (
    queries.quality_scores,
    queries.quality_verdicts,
    queries.exact_duplicates,
    queries.simhash_groups,
    queries.repeated_passages,
    queries.secret_findings,
    queries.page_texts,
    queries.bpe_round_trip,
    queries.packed_sequences,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and either write its result to Parquet or show it."""
    parser = argparse.ArgumentParser(
        prog="python -m starforge.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("data_dir", help="the folder of source tables")
        subparser.add_argument(
            "--output", help="a new folder for the result; else show some rows"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    result_df = options.query(
        SparkSession.getActiveSession() or build_session(), options.data_dir
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
