"""Command-line interface. Run ``python -m airshed <command> --help`` for details of each job."""

import argparse
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from airshed.cli import batch, catalog, messaging, serving
from airshed.errors import AirshedError
from airshed.session import build_session

_COMMANDS = (*messaging.COMMANDS, *batch.COMMANDS, *serving.COMMANDS, *catalog.COMMANDS)
_PATH_ERROR_CLASSES = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print its summary as JSON, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("airshed").setLevel(logging.INFO)
    try:
        summary = args.run(build_session(f"airshed {args.command}"), args)
    except (AirshedError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERROR_CLASSES
        ):
            raise
        print(f"airshed: {error}", file=sys.stderr)
        return 1
    if summary is not None:
        print(json.dumps(summary, default=str))
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="airshed", description="Air-quality data jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command in _COMMANDS:
        command.add_to(subparsers)
    return parser
