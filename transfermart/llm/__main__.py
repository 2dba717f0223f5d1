"""Run one corpus operator over a folder's ``documents`` and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from transfermart.catalog import get_module_queries
from transfermart.llm import queries
from transfermart.session import build_session
from transfermart.storage.scratch import cleaning_up


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    available_queries = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="python -m transfermart.llm", description=__doc__
    )
    parser.add_argument(
        "query",
        choices=available_queries,
        metavar="query",
        help=", ".join(available_queries),
    )
    parser.add_argument(
        "--source", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    args = parser.parse_args(argv)
    spark = spark or build_session(args.master)
    with cleaning_up(spark):
        available_queries[args.query](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
