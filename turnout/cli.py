"""Command-line interface: ``python -m turnout <job> ...``.

Each job function becomes a subcommand. Its parameters after ``spark`` become CLI arguments, and its
docstring becomes the help text. Jobs that write results require an explicit output path.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from turnout.plans import (
    audits,
    backtest,
    diagnostics,
    engagement,
    evaluation,
    exports,
    features,
    preparation,
    season,
    selection,
    signups,
    training,
)
from turnout.session import start_session
from turnout.streaming import messages, monitoring, registrations

_MODULES = (
    season,
    exports,
    audits,
    engagement,
    features,
    preparation,
    training,
    selection,
    backtest,
    signups,
    evaluation,
    diagnostics,
    registrations,
    messages,
    monitoring,
)


def discover_jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters), None) == "spark"
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="turnout", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.default is False:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option,
                    default=parameter.default,
                    required=parameter.name == "output",
                )
        subparser.add_argument(
            "--save-to", help="write the returned rows to this new folder as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Run the named job, and save its result or show the first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    job = discover_jobs(modules)[args.pop("job")]
    save_to = args.pop("save_to")
    result = job(start_session(), **args)
    if result is None:
        return
    if save_to:
        result.write.parquet(save_to)
    else:
        result.show(truncate=40)
