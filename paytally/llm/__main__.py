"""Apply one of the operators for training text to a table of a data folder."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from paytally.llm.queries import QUERIES
from paytally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write the result to Parquet or show a preview."""
    parser = ArgumentParser(prog="python -m paytally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", help="new folder for the whole result; else some rows are shown"
        )
    args = parser.parse_args(argv)
    result = QUERIES[args.name](build_session(), args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


if __name__ == "__main__":
    main()
