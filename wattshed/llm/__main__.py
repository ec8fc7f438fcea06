"""Command-line interface for the corpus queries: ``python -m wattshed.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from wattshed.llm.queries import QUERIES
from wattshed.runtime import build_session, cleanup_scratch


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(
        prog="wattshed.llm", description="Training data from a text corpus."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder of the Parquet input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query in its own SparkSession and write the result as Parquet."""
    args = build_parser().parse_args(argv)
    spark = build_session(f"wattshed {args.query.__name__}", args.master)
    try:
        args.query(spark, args.data).write.parquet(args.output)
    finally:
        cleanup_scratch(spark)
        spark.stop()


if __name__ == "__main__":
    main()
