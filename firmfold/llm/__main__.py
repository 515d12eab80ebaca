"""Command-line interface: `python -m firmfold.llm <query> <data folder> <output>`."""

import argparse
from collections.abc import Sequence

from firmfold.llm.queries import QUERIES
from firmfold.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query on a data folder, and write its result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog="firmfold.llm", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        cmd = subparsers.add_parser(
            query.__name__, help=query.__doc__.partition("\n")[0]
        )
        cmd.set_defaults(query=query)
        cmd.add_argument("data_dir")
        cmd.add_argument("output")
    args = parser.parse_args(argv)
    args.query(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
