"""Ingest, clean and analyse a film catalogue with Spark."""

import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from filmledger import commands
from filmledger.logs import configure_logging
from filmledger.registry import discover_queries
from filmledger.session import start_session
from filmledger.settings import SettingsError, load_settings
from filmledger.sources.tables import MissingTableError

_MAX_DISPLAY_WIDTH = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    try:
        settings = load_settings(arguments.settings)
        if arguments.command == "fetch":
            settings.service.require_access()
        configure_logging(settings.run)
        tables = arguments.action(start_session(settings.spark), settings, arguments)
    except (SettingsError, MissingTableError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    for name, rows in tables.items():
        print(name)
        rows.show(arguments.rows, truncate=_MAX_DISPLAY_WIDTH)
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="filmledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(
        action: Callable, reads_data: bool = False, rows: int = 20
    ) -> ArgumentParser:
        command = subparsers.add_parser(action.__name__, help=action.__doc__)
        command.set_defaults(action=action)
        command.add_argument(
            "--settings", metavar="FILE", help="a TOML file with settings"
        )
        command.add_argument(
            "--rows", type=int, default=rows, help="rows to show of each result"
        )
        if reads_data:
            command.add_argument(
                "--data", required=True, help="the folder of the input tables"
            )
        return command

    fetch = add(commands.fetch, reads_data=True)
    fetch.add_argument(
        "--ids", type=int, nargs="+", help="films to add to the requests first"
    )
    source = add(commands.run, rows=200).add_mutually_exclusive_group()
    source.add_argument(
        "--data", help="a data folder whose log of responses is the input"
    )
    source.add_argument(
        "--requests", metavar="DATA", help="a data folder whose requests to fetch"
    )
    source.add_argument("--ids", type=int, nargs="+", help="films to fetch")
    add(commands.ingest, reads_data=True)
    for stage in (commands.clean, commands.rank, commands.analyse, commands.chart):
        add(stage)

    add(commands.refresh, reads_data=True)
    add(commands.compact)
    backfill = add(commands.backfill, reads_data=True)
    backfill.add_argument(
        "--days", type=date.fromisoformat, nargs="+", help="reload just these"
    )
    export = add(commands.export)
    export.add_argument("table", help="the folder of a stored table")
    export.add_argument("--to", help="another folder to publish in")
    add(commands.folders).add_argument("table", help="the folder of a stored table")

    subparsers.add_parser("list", help="Name all queries and say what they do.")
    query = add(commands.query, reads_data=True)
    query.add_argument("name", choices=discover_queries(), metavar="NAME")
    query.add_argument(
        "--output", help="a new folder to write the result to as Parquet"
    )
    streams = [name for name in discover_queries() if name.startswith("stream_")]
    add(commands.stream, reads_data=True).add_argument(
        "name", choices=streams, metavar="NAME"
    )
    return parser
