"""Command-line interface: ``python -m carecensus JOB [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from types import ModuleType
from typing import get_args, get_origin

from carecensus.catalog import JOB_MODULES, jobs
from carecensus.session import build_session
from carecensus.sources.problems import DataQualityError


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(
        prog="carecensus", description="Provider registry jobs."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=description)
        command.add_argument(
            "--data-dir", default=".", help="folder of the input tables"
        )
        command.add_argument(
            "--save", metavar="PATH", help="new folder for the result as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --save"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                command.add_argument(
                    f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
                )
    return parser


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    """Map a ``bool``, ``T``, ``T | None`` or ``Sequence[T]`` parameter to argparse kwargs."""
    value_type, *_ = get_args(param.annotation) or [param.annotation]
    if value_type is bool:
        return {"action": "store_true"}
    return {
        "type": date.fromisoformat if value_type is date else value_type,
        "nargs": "+" if get_origin(param.annotation) is Sequence else None,
        "default": param.default,
        "help": None if param.default is None else "default: %(default)s",
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> int:
    options = vars(build_parser(modules).parse_args(argv))
    job_name, output_path, num_rows = (
        options.pop(key) for key in ("job", "save", "show")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("carecensus").setLevel(logging.INFO)
    try:
        result = jobs(modules)[job_name](
            build_session(f"carecensus {job_name}"), **options
        )
    except DataQualityError as error:
        print(f"Stopped: {error}", file=sys.stderr)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=False)
    return 0
