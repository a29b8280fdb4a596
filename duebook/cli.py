"""Command-line interface for listing and running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import re
from collections.abc import Sequence
from datetime import date

from duebook import catalog
from duebook.publishing.export import write_csv_export
from duebook.session import build_session
from duebook.sources.tables import publish_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for area in catalog.AREAS:
            print(f"{area}:")
            for name, job in catalog.jobs(area).items():
                print(f"  {name:<28} {inspect.getdoc(job).splitlines()[0]}")
        return

    job = catalog.jobs()[args.job]
    job_kwargs = dict(args.settings)
    try:
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job}: {error}")
    result = job(build_session(settings=dict(args.conf)), args.data_dir, **job_kwargs)
    if args.parquet:
        publish_table(result, args.parquet)
    elif args.csv:
        write_csv_export(result, args.csv)
    else:
        result.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duebook", description="Ledger aging on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="job")
    run_parser.add_argument("data_dir", help="the folder that holds the tables")
    run_parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_setting,
        metavar="name=value",
        help="arguments of the job, such as as_of=2024-03-31 width=15 partner_ids=[1,2]",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        help="a Spark setting, as name=value",
    )
    output_group = run_parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--parquet", metavar="FOLDER", help="store the result as Parquet"
    )
    output_group.add_argument("--csv", metavar="FOLDER", help="store the result as CSV")
    output_group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print so many rows"
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, got {text!r}")
    return name, value


def _parse_setting(text: str) -> tuple[str, object]:
    name, value = _parse_key_value(text)
    try:
        return name, _parse_dates(json.loads(value))
    except json.JSONDecodeError:
        return name, _parse_dates(value)


def _parse_dates(value: object) -> object:
    if isinstance(value, list):
        return [_parse_dates(entry) for entry in value]
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        return date.fromisoformat(value)
    return value
