"""Cluster text files of points: `python -m kentro INPUT OUTPUT K TOL ALGO`."""

from __future__ import annotations

import argparse
import logging
import re
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from kentro.fit import validate_stopping_criteria
from kentro.functions.numbers import INTEGER, parse_number
from kentro.operators.sampling import validate_k
from kentro.plans.runs import ALGORITHMS
from kentro.plans.text_jobs import resume, run
from kentro.session import get_session


def integer(text: str) -> int:
    """Like `int`, but without its tolerance for spaces, underscores and other digits."""
    if not re.fullmatch(INTEGER, text):
        raise ValueError(text)
    return int(text)


def parse_arguments(arguments: Sequence[str] | None) -> argparse.Namespace:
    """Check the arguments before any session is started."""
    parser = argparse.ArgumentParser(
        prog="kentro", description="Cluster text files of points."
    )
    parser.add_argument("input", help="file or folder of lines 'x y'")
    parser.add_argument("output", help="new folder for labelled lines and models")
    parser.add_argument("k", type=integer, help="number of starting centroids")
    parser.add_argument(
        "tol", type=parse_number, help="stop when no centroid moves farther"
    )
    parser.add_argument(
        "algo", type=str.lower, choices=ALGORITHMS, help="how to draw the start"
    )
    parser.add_argument("--seed", type=integer, help="seed of the draws")
    parser.add_argument(
        "--max-iter", type=integer, help="stop after this many iterations in all"
    )
    parser.add_argument(
        "--dim", type=integer, help="coordinates per line; by default 2"
    )
    parser.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        help="fail on a bad point or model line",
    )
    origin = parser.add_mutually_exclusive_group()
    origin.add_argument("--start", help="model folder to begin with instead of drawing")
    origin.add_argument(
        "--resume", action="store_true", help="finish the stopped run in OUTPUT"
    )
    options = parser.parse_args(arguments)
    try:
        validate_k(options.k)
        validate_stopping_criteria(options.tol, options.max_iter)
    except ValueError as error:
        parser.error(str(error))
    if options.dim is not None and options.dim < 1:
        parser.error("--dim must be at least 1")
    return options


def main(arguments: Sequence[str] | None = None) -> int:
    """Run or resume one clustering, and return the exit status."""
    options = parse_arguments(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("kentro").setLevel(logging.INFO)
    try:
        print(_resume(options) if options.resume else _run(options))
    except (AnalysisException, OSError, ValueError) as error:
        print(f"kentro: {error}", file=sys.stderr)
        return 1
    return 0


def _run(options: argparse.Namespace) -> str:
    folders = options.input, options.output
    report = run(
        get_session(), *folders, start=options.start, **_get_explicit_settings(options)
    )
    ending = "converged" if report.fit.converged else "not converged"
    return (
        f"{report.n_lines} lines in {len(report.fit.model)} clusters after "
        f"{report.fit.n_iter} iterations ({ending}); {report.n_rejected} lines quarantined"
    )


def _resume(options: argparse.Namespace) -> str:
    step = resume(
        get_session(), options.input, options.output, **_get_explicit_settings(options)
    )
    if step is None:
        raise FileNotFoundError(f"no run to resume in {options.output}")
    return f"finished at step {step}"


def _get_explicit_settings(options: argparse.Namespace) -> dict:
    """The settings that were typed. A resumed run takes the others from its record."""
    names = ("k", "tol", "algo", "seed", "max_iter", "dim", "strict")
    return {
        name: value for name in names if (value := getattr(options, name)) is not None
    }


if __name__ == "__main__":
    sys.exit(main())
