"""Command-line entry point for the table jobs: `python -m kentro.plans JOB DATA_DIR`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from kentro.plans import (
    applications,
    assigning,
    choosing,
    drawing,
    fitting,
    loading,
    reporting,
    streams,
    upkeep,
    variants,
)
from kentro.session import get_session

_JOB_MODULES = (
    loading,
    assigning,
    drawing,
    fitting,
    variants,
    choosing,
    reporting,
    applications,
    upkeep,
    streams,
)

# Optional parameters that some jobs accept, mapped to their type and help text.
_OPTIONS = {
    "output": (
        str,
        "folder for what the job stores; by default a new one in the shared folder",
    ),
    "seed": (int, "seed of the draws"),
    "max_iter": (int, "the most iterations that a run may take"),
}


def get_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs that take `(spark, data_dir)`, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kentro.plans")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_table_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds the Parquet tables")
        subparser.add_argument(
            "--result", help="new folder for the result; by default it is shown"
        )
        for option, (arg_type, help_text) in _OPTIONS.items():
            if option in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--" + option.replace("_", "-"), type=arg_type, help=help_text
                )
    args = parser.parse_args(argv)
    options = {name: getattr(args, name, None) for name in _OPTIONS}
    options = {name: value for name, value in options.items() if value is not None}
    result = args.job(get_session(), args.data_dir, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


if __name__ == "__main__":
    main()
