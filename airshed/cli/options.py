"""Helpers for declaring CLI commands and their shared options."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from airshed.operators.headers import HeaderRules
from airshed.schema import PM25_LIMIT

Summary = dict[str, Any] | None
Handler = Callable[[SparkSession, argparse.Namespace], Summary]
Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A subcommand whose name and help text come from its handler's name and docstring."""

    run: Handler
    options: tuple[Option, ...]

    def add_to(self, subparsers: Any) -> None:
        """Register this command on the object returned by ``add_subparsers``."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag, settings in self.options:
            parser.add_argument(flag, **settings)
        parser.set_defaults(run=self.run)


def command(*options: Option) -> Callable[[Handler], Command]:
    """Return a decorator that wraps a handler in a command with the given options."""
    return lambda handler: Command(handler, options)


def required(flag: str, help_text: str, **settings: Any) -> Option:
    """Define a required option."""
    return option(flag, help_text, required=True, **settings)


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


def option(flag: str, help_text: str, **settings: Any) -> Option:
    """Define an option whose ``settings`` are passed to ``add_argument``."""
    full_help = (
        f"{help_text} (default: %(default)s)" if "default" in settings else help_text
    )
    return flag, {"help": full_help, **settings}


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) <= 0:
        raise argparse.ArgumentTypeError(f"must be above zero, not {text}")
    return int(text)


def resolve_header_rules(rules: HeaderRules, args: argparse.Namespace) -> HeaderRules:
    """Return a copy of ``rules`` with the ``--exact-headers`` flag applied."""
    return replace(rules, exact_only=args.exact_headers)


OUTPUT_OPTION = required("--output", "folder below which the outputs are written")
EXACT_HEADERS_OPTION = flag_option(
    "--exact-headers", "bind a field only to a column of exactly its name"
)
LIMIT = option(
    "--pm25-limit", "PM2.5 above this is an exceedance", type=float, default=PM25_LIMIT
)
