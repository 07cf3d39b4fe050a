"""Run a corpus operator on a data directory using its production settings.

python -m airshed.llm near_duplicates --data tables/ --output classes/
"""

import argparse
import inspect
from collections.abc import Sequence

from airshed.llm import queries
from airshed.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named on the command line and write or print its result."""
    args = build_parser().parse_args(argv)
    result = args.run(build_session(f"airshed {args.query}"), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per function in :mod:`airshed.llm.queries`."""
    parser = argparse.ArgumentParser(
        prog="airshed.llm", description="Text-corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ != queries.__name__:
            continue
        description = inspect.getdoc(query)
        help_text = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=help_text, description=description)
        subparser.add_argument("--data", required=True, help="the folder of tables")
        subparser.add_argument(
            "--output", help="a new folder for Parquet; printed if not given"
        )
        subparser.set_defaults(run=query)
    return parser


if __name__ == "__main__":
    main()
