"""Run one text operator over a corpus folder, and write its result as Parquet to a new folder.

The corpus folder holds documents.parquet, and benchmark.parquet or pages.parquet for the operators that read them.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from flagfall.llm import queries
from flagfall.session import build_session

OPERATORS = (
    queries.warc_round_trip,
    queries.quality_ledger,
    queries.language_id,
    queries.benchmark_contamination,
    queries.balanced_shards,
    queries.secret_spans,
    queries.token_file_round_trip,
    queries.personal_data_spans,
    queries.bpe_round_trip,
    queries.near_duplicate_documents,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m flagfall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="OPERATOR")
    for query in OPERATORS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.set_defaults(run=query)
        subparser.add_argument(
            "--corpus", required=True, help="the folder with the input tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for the result, which must not exist yet",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(), args.corpus).write.parquet(args.output)
