"""Run one corpus query on a folder of source tables, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from strongroom.llm import queries
from strongroom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: func for name, func in functions if func.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m strongroom.llm", description=__doc__
    )
    parser.add_argument("name", choices=list(queries_by_name))
    parser.add_argument(
        "--source", required=True, help="folder with one <table>.parquet each"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"strongroom {args.name}")
    queries_by_name[args.name](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
