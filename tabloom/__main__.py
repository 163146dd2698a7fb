"""Run any job from the command line: ``python -m tabloom <job> --data-dir <folder>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from tabloom.jobs import Job, get_all_jobs
from tabloom.session import build_session
from tabloom.sources.snapshots import write_table

OPTION_TYPES = {"str": str, "int": int, "float": float}


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each string, numeric or boolean parameter."""
    parser = argparse.ArgumentParser(prog="tabloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, function in sorted((jobs or get_all_jobs()).items()):
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(function=function)
        _add_parameters(subparser, function)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as a table instead of showing it",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the selected job, then save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    function = options.pop("function")
    master = options.pop("master")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabloom").setLevel(logging.INFO)
    result = function(build_session(master), **options)
    if save_path:
        write_table(result, save_path)
    else:
        result.show()


def _add_parameters(parser: argparse.ArgumentParser, function: Callable) -> None:
    for parameter in inspect.signature(function).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        type_name = parameter.annotation.removesuffix(" | None")
        if type_name == "bool":
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif type_name in OPTION_TYPES:
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=OPTION_TYPES[type_name],
                required=is_required,
                default=argparse.SUPPRESS,
            )


if __name__ == "__main__":
    main()
