"""Apply one corpus operator to a folder of tables: ``python -m mirrorproof.llm``."""

import argparse
import inspect
from collections.abc import Sequence

from mirrorproof.llm import queries
from mirrorproof.session import session_builder
from mirrorproof.sources.tables import save_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run a predefined query and save its result under the query's name in the output folder."""
    parser = argparse.ArgumentParser(prog="mirrorproof.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(dest="name", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument("folder", help="folder of corpus tables")
            subparser.add_argument("out", help="folder for the result")
    args = parser.parse_args(argv)

    spark = session_builder(f"mirrorproof {args.name}").getOrCreate()
    query = getattr(queries, args.name)
    query_kwargs = (
        {"out": f"{args.out}/archives"} if query is queries.archive_revisits else {}
    )
    save_table(query(spark, args.folder, **query_kwargs), f"{args.out}/{args.name}")


if __name__ == "__main__":
    main()
