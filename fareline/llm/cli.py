"""Command-line entry point. Run with ``python -m fareline.llm <job>`` or through ``spark-submit``."""

import argparse
from collections.abc import Sequence

from fareline.llm import queries
from fareline.registry import discover_queries
from fareline.session import build_session
from fareline.sinks.datasets import publish_parquet, require_path_absent


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = build_session()
    try:
        # Jobs fit their models eagerly, so fail fast if the output path already exists.
        require_path_absent(spark, args.output)
        publish_parquet(args.job(spark, args.data), args.output)
    except FileExistsError as error:
        raise SystemExit(f"fareline.llm: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fareline.llm", description="Prepare text corpora for language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_queries(queries).items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with the tables documents, pages and benchmark",
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="new folder for the result; it appears once complete",
        )
    return parser
