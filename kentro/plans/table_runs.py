"""Checkpointed table clustering, where a session failure loses at most the step in progress.

Both jobs checkpoint every model in `output` (see `kentro.sources.run_folder`). Repeating a call
resumes from the latest checkpoint and returns the same result as an uninterrupted run.

`tol` and `max_iter` (counted from step 0) may change between calls, but saved steps are never
rolled back. The checkpoints depend on everything else, so changed settings, changed input points or
a folder of unrelated files are rejected before anything is written. Row order and partitioning do
not affect the result. Concurrent calls on the same folder are not supported.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from kentro.fit import Fit
from kentro.functions.draws import DEFAULT_SEED
from kentro.functions.geometry import XY, Axes, in_range
from kentro.model import Model
from kentro.operators.assign import assign_nearest
from kentro.operators.averaging import cached_coordinates
from kentro.operators.sampling import validate_k
from kentro.operators.seeding import init_random
from kentro.plans.runs import (
    TABLE,
    ChangedInputError,
    Points,
    RunSettings,
    digest_aggregates,
    init_with_checkpoints,
    fit_with_checkpoints,
)
from kentro.sources.run_folder import (
    INIT,
    LLOYD,
    EMPTY_INPUT_DIGEST,
    InputDigest,
    RunFolder,
)

_STOPPING_RULE_FIELDS = ("tol", "max_iter")


class TableRun(NamedTuple):
    """The full fit, and the stored copy of the input with `cluster_id` and `distance` added."""

    fit: Fit
    labelled: DataFrame


def run_table(
    points: DataFrame,
    output: str,
    k: int,
    tol: float,
    algo: str,
    seed: int = DEFAULT_SEED,
    *,
    max_iter: int | None = None,
    power: float = 1,
    axes: Axes = XY,
    key: str = "point_id",
) -> TableRun:
    """Start or resume a checkpointed `kmeans` or `kmeanspp` run (`algo` is `kmeans` or `kmeans++`).

    Rows with out-of-range coordinates are excluded from initialization and fitting. All rows are
    labelled by `assign_nearest` and written to `<output>/assignments`. Existing labels are archived
    before further iterations make them stale. A corrupt line in the saved initial model raises an
    error that includes the line.
    """
    validate_k(k)
    settings = RunSettings(tol, k, algo.lower(), seed, max_iter, power=power)
    with _prepare_run(points, output, settings, axes, key) as (valid_points, folder):
        fit = _resume_fit(
            valid_points,
            folder,
            settings,
            _load_or_init_model(valid_points, folder, settings),
        )
    if not folder.assignments.is_finished():
        folder.set_aside(folder.assignments)
        assign_nearest(points, fit.model, axes).write.parquet(folder.assignments.path)
    if settings.draws_by_distance:
        fit = replace(
            fit, seeding=tuple(map(fit.start.first, range(1, len(fit.start) + 1)))
        )
    return TableRun(fit, folder.spark.read.parquet(folder.assignments.path))


def fit_table(
    points: DataFrame,
    output: str,
    start: Model,
    tol: float,
    max_iter: int | None = None,
    *,
    axes: Axes = XY,
) -> Fit:
    """Start or resume a checkpointed `fit_lloyd` run on the rows with in-range coordinates.

    The result includes every step since `start`, including those from earlier calls.
    """
    settings = RunSettings(tol, max_iter=max_iter)
    with _prepare_run(points, output, settings, axes) as (valid_points, folder):
        if not folder.model_folder(LLOYD, 0).is_finished():
            folder.save_model(LLOYD, 0, start)
        elif folder.load_model(LLOYD, 0, len(axes), strict=bool(start)) != start:
            raise ValueError(f"the fit in {output} has another start")
        return _resume_fit(valid_points, folder, settings, start)


@contextmanager
def _prepare_run(
    points: DataFrame,
    output: str,
    settings: RunSettings,
    axes: Axes,
    key: str | None = None,
) -> Iterator[tuple[Points, RunFolder]]:
    """Yield the valid points and run folder. One scan fills the cache and computes the digest."""
    spark = points.sparkSession
    with cached_coordinates(points.filter(in_range(axes)), axes, key) as (
        cached_df,
        cached_axes,
    ):
        _record_or_verify_settings(
            RunFolder(spark, output), replace(settings, dim=len(axes), source=TABLE)
        )
        digest = InputDigest(*cached_df.agg(*digest_aggregates(xxhash64("*"))).first())
        folder = RunFolder(spark, output, digest)
        _check_points_unchanged(folder)
        yield Points(cached_df, cached_axes, key=key), folder


def _record_or_verify_settings(folder: RunFolder, settings: RunSettings) -> None:
    """Record the settings in a new or empty folder, or verify that they match the recorded ones."""
    requested = asdict(settings)
    if not (recorded := folder.settings()) and not folder.parts():
        folder.save_settings(requested)
        return
    if recorded.get("source") != TABLE:
        raise FileExistsError(f"{folder.root.path} exists, and holds no run on a table")
    for name, value in recorded.items():
        if name not in _STOPPING_RULE_FIELDS and requested[name] != value:
            raise ValueError(f"the run has {name}={value}, not {requested[name]}")


def _check_points_unchanged(folder: RunFolder) -> None:
    for phase in (INIT, LLOYD):
        steps = folder.finished_steps(phase)
        if steps and folder.made_from(phase, steps[-1]) != folder.digest:
            raise ChangedInputError(
                f"the models in {folder.root.path} were made from other points than these "
                f"{folder.digest.n_lines}; to go on with these, fit from the last in a new folder"
            )


def _load_or_init_model(
    points: Points, folder: RunFolder, settings: RunSettings
) -> Model:
    """Return the initial model (step 0), sampling only the centroids not yet checkpointed."""

    def load_checkpoint(phase: str, step: int) -> Model:
        return folder.load_model(
            phase, step, len(points.axes), strict=folder.digest != EMPTY_INPUT_DIGEST
        )

    if folder.model_folder(LLOYD, 0).is_finished():
        return load_checkpoint(LLOYD, 0)
    if not settings.draws_by_distance:
        df, axes, _, key = points
        start = init_random(df, settings.k, settings.seed, axes=axes, key=key).model
    elif steps := folder.finished_steps(INIT):
        start = init_with_checkpoints(
            points, folder, steps[-1] + 1, load_checkpoint(INIT, steps[-1]), settings
        )
    else:
        start = init_with_checkpoints(points, folder, 0, Model(), settings)
    folder.save_model(LLOYD, 0, start)
    return start


def _resume_fit(
    points: Points, folder: RunFolder, settings: RunSettings, start: Model
) -> Fit:
    saved_fit = folder.load_fit(start, settings.tol)
    is_complete = saved_fit.converged or settings.iterations_left(saved_fit.n_iter) == 0
    if not start or (saved_fit.steps and is_complete):
        return saved_fit
    folder.set_aside(folder.assignments)
    new_fit = fit_with_checkpoints(
        points, folder, saved_fit.n_iter, saved_fit.model or start, settings
    )
    return replace(saved_fit, steps=saved_fit.steps + new_fit.steps)
