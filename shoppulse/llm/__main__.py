"""Run a predefined corpus query: ``python -m shoppulse.llm <query> <folder> <output>``."""

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shoppulse.llm import queries
from shoppulse.session import build_session


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the predefined queries, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "folder"]
        and name[0] != "_"
    }


def main() -> None:
    """Run the query given on the command line and write its result to a new Parquet table."""
    queries_by_name = named_queries()
    parser = argparse.ArgumentParser(
        prog="shoppulse.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("folder", help="holds one <table>.parquet per corpus table")
    parser.add_argument("output", help="where to write the result")
    args = parser.parse_args()
    result = queries_by_name[args.query](build_session(args.query), args.folder)
    result.write.parquet(args.output)


if __name__ == "__main__":
    main()
