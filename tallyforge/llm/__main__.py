"""Run a corpus operator on the tables in a directory and write the result as a Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from tallyforge.llm import queries
from tallyforge.session import build_session, local_session
from tallyforge.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }
    parser = argparse.ArgumentParser(prog="tallyforge.llm", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="size the session for this one machine"
    )
    parser.add_argument("query", choices=registry)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    options = parser.parse_args(argv)
    spark = (local_session if options.local else build_session)(
        f"tallyforge {options.query}"
    )
    print(write_table(registry[options.query](spark, options.data_dir), options.output))


if __name__ == "__main__":
    main()
