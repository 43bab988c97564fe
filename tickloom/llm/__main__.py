"""Run a corpus query on a folder of Parquet tables."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tickloom.llm.queries import CATALOGUE
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in CATALOGUE:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("data_dir", metavar="FOLDER")
        subparser.add_argument(
            "output", metavar="OUTPUT", help="new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tickloom-{args.query.__name__}", settings={})
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
