"""Run one of the credit-risk and fraud jobs over a folder of input tables."""

import argparse
import dataclasses
import inspect
import sys
import tomllib
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from riskweave.cluster import build_session
from riskweave.errors import JobError
from riskweave.jobs import JOBS
from riskweave.plans.run import RunSettings

# Each job exposes only the options that match its parameters.
_OPTIONS = {
    "output_dir": {
        "help": "the folder that keeps tables, models and checkpoints from one run to the next"
    },
    "models_dir": {
        "help": "the output folder of a training, whose models then serve in place of the supplied ones"
    },
    "files_dir": {"help": "the folder of delivered files, with a subfolder per feed"},
    "scenario": {"help": "a name from the scenarios table"},
    "scenarios": {
        "nargs": "+",
        "help": "names from the scenarios table; by default all",
    },
    "client_id": {
        "type": int,
        "help": "report on this borrower and not on the five riskiest",
    },
    "retrain": {
        "action": "store_true",
        "help": "train new models even if there are saved ones",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the day on which look-backs end, as YYYY-MM-DD",
    },
    "previous_as_of": {
        "type": date.fromisoformat,
        "help": "the as-of date of the figures to compare with",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "load only what has arrived from this day on, as YYYY-MM-DD",
    },
    "economy": {"help": "the economy in which the borrowers live"},
    "horizon": {"type": int, "help": "the number of months to forecast"},
    "seed": {"type": int, "help": "the seed of the draw"},
    "count": {"type": int, "help": "the number of borrowers to list"},
    "files_per_batch": {
        "type": int,
        "help": "the most files that a stream takes in one batch",
    },
    "state_partitions": {
        "type": int,
        "help": "the number of parts that a stream's state gets on its first start",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        settings = apply_overrides(
            _get_job_defaults(job),
            tomllib.loads(args.settings.read_text()) if args.settings else {},
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    try:
        result = job(build_session(), args.data_dir, **{**settings, **options})
    except (JobError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def apply_overrides(
    defaults: Mapping[str, Any], overrides: Mapping[str, Any]
) -> dict[str, Any]:
    """Return the overridden settings. Dataclass settings are merged recursively, preserving unspecified fields."""
    settings = {}
    for name, value in overrides.items():
        if name not in defaults:
            raise ValueError(
                f"There is no setting {name}; choose from {', '.join(defaults)}."
            )
        default = defaults[name]
        is_nested = dataclasses.is_dataclass(default)
        settings[name] = (
            dataclasses.replace(default, **apply_overrides(vars(default), value))
            if is_nested
            else value
        )
    return settings


def _get_job_defaults(job: Callable) -> dict[str, Any]:
    """Return parameter defaults, skipping the session and data directory. ``**settings`` expands to ``RunSettings``."""
    _, _, *parameters = inspect.signature(job).parameters.values()
    defaults = {}
    for parameter in parameters:
        is_var_keyword = parameter.kind is parameter.VAR_KEYWORD
        defaults |= (
            vars(RunSettings())
            if is_var_keyword
            else {parameter.name: parameter.default}
        )
    return defaults


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        for option in (
            option for option in _get_job_defaults(job) if option in _OPTIONS
        ):
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
        subparser.add_argument(
            "--settings",
            type=Path,
            metavar="FILE",
            help="a TOML file of further settings",
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="without --save, the rows to print",
        )
    return parser
