"""Jobs that cluster text files from an input folder and write the results to an output folder.

`run` executes the full pipeline and `resume` completes an interrupted run; the other jobs each run
a single stage. All write invalid lines to `<output>/quarantine`, and all except `resume` fail if
the output folder exists. With `strict`, an invalid input or model line fails the job and is
included in the error. See `kentro.sources.run_folder` for the output layout.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnull, struct, when, xxhash64

from kentro.fit import Fit, Step, validate_stopping_criteria
from kentro.frames import create_local_dataframe
from kentro.functions.draws import DEFAULT_SEED, derive_salt
from kentro.functions.geometry import XY, Axes, vector_axes, vector_sql
from kentro.model import Model, collect_centroids
from kentro.operators.assign import label_points, nearest_distance
from kentro.operators.averaging import cached_coordinates
from kentro.operators.lloyd import lloyd_step
from kentro.operators.lots import sample_by_weight, sample_per_bucket
from kentro.operators.sampling import validate_k, count_duplicates
from kentro.operators.saved_runs import saved_models
from kentro.plans.runs import (
    TEXT,
    ChangedInputError,
    Points,
    RunSettings,
    digest_aggregates,
    init_with_checkpoints,
    fit_with_checkpoints,
)
from kentro.sources.line_tables import read_run_lines
from kentro.sources.run_folder import (
    INIT,
    LLOYD,
    EMPTY_INPUT_DIGEST,
    InputDigest,
    RunFolder,
)
from kentro.sources.scratch import ScratchFolder, materialize
from kentro.sources.text import (
    GOOD,
    MALFORMED,
    load_model,
    parse_points,
    read_lines,
    write_assignments,
    write_centroid_texts,
    write_centroids,
)

logger = logging.getLogger(__name__)


class BadLinesError(ValueError):
    """Raised in strict mode when the input has invalid lines, after all of them are quarantined."""


class RunTotals(NamedTuple):
    """Counts of a completed run's labelled and quarantined lines, final centroids and iterations."""

    n_lines: int
    n_rejected: int
    n_clusters: int
    n_iter: int


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. `sizes` maps each non-empty final cluster to its labelled line count."""

    fit: Fit
    sizes: dict[int, int]
    n_rejected: int

    @property
    def n_lines(self) -> int:
        return sum(self.sizes.values())

    @property
    def totals(self) -> RunTotals:
        return RunTotals(
            self.n_lines, self.n_rejected, len(self.fit.model), self.fit.n_iter
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per initial centroid; `center` is null if the cluster was dropped."""
        run_stats = (self.fit.n_iter, self.n_rejected)
        rows = [
            (i, start, self.fit.model.get(i), self.sizes.get(i, 0), *run_stats)
            for i, start in self.fit.start.items()
        ]
        schema = (
            "cluster_id int, start array<double>, center array<double>, n_lines bigint, "
            "n_iter int, n_rejected bigint"
        )
        return create_local_dataframe(spark, rows, schema)


class _Checkpoint(NamedTuple):
    """A run's latest completed model. The defaults represent a run with no centroids yet."""

    phase: str = INIT
    step: int = -1
    model: Model = Model()
    is_fitted: bool = False


class _Input(NamedTuple):
    """A job's valid input lines, their digest and the number of rejected lines."""

    lines: Points
    digest: InputDigest
    n_rejected: int


def run(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int,
    tol: float,
    algo: str,
    seed: int = DEFAULT_SEED,
    *,
    max_iter: int | None = None,
    dim: int = 2,
    strict: bool = False,
    start: str | None = None,
    owner: str | None = None,
) -> RunReport:
    """Sample `k` initial centroids, iterate until none moves more than `tol`, and label every line.

    `algo` (case-insensitive) is `kmeans` for uniform random initialization or `kmeans++` for
    distance-weighted initialization; `start` is a model folder to load instead of sampling. With
    `strict`, an invalid line fails the run before fitting. The settings are recorded first, so
    `resume` can recover from an interruption at any stage. `owner` is metadata only, and lets a
    caller that launches many runs identify its own folders.
    """
    validate_k(k)
    settings = RunSettings(
        tol, k, algo.lower(), seed, max_iter, dim, strict, start, owner
    )
    lines = read_lines(spark, input_path)
    checkpoint = _initial_checkpoint(spark, settings)
    folder = RunFolder.create(spark, output)
    folder.save_settings(asdict(settings))
    report = _finish_run(lines, folder, settings, checkpoint)
    if not settings.draws_by_distance:
        return report
    initial_model = report.fit.start
    seeding = tuple(map(initial_model.first, range(1, min(len(initial_model) + 1, k))))
    return replace(report, fit=replace(report.fit, seeding=seeding))


def resume(
    spark: SparkSession,
    input_path: str,
    output: str,
    tol: float | None = None,
    *,
    k: int | None = None,
    algo: str | None = None,
    seed: int | None = None,
    max_iter: int | None = None,
    dim: int | None = None,
    strict: bool | None = None,
) -> int | None:
    """Resume the run in `output` from its latest checkpoint and return the final step number.

    A run resumed any number of times produces the same steps and labels as an uninterrupted one.
    Omitted settings default to their recorded values. Only `tol`, `strict` and `max_iter` (counted
    from step 0) may be overridden, because the saved models depend on the other settings.

    They also depend on the input. If work remains and the valid lines have changed since the latest
    checkpoint, `ChangedInputError` is raised before anything is written. Moving, repartitioning or
    reordering the input, or removing invalid lines, does not count as a change.

    Models written by another program have no recorded settings. They require `tol`, plus `k` if
    initialization is incomplete. With no completed model, initialization restarts, which requires
    `k` and `algo`. Returns None without writing if those are unknown or the latest model is empty.
    """
    folder = RunFolder(spark, output)
    recorded = folder.settings()
    init_params = {"k": k, "algo": algo and algo.lower(), "seed": seed}
    settings = RunSettings.merged(
        recorded,
        source=TEXT,
        tol=tol,
        max_iter=max_iter,
        dim=dim,
        strict=strict,
        **init_params,
    )
    checkpoint = _load_checkpoint(folder, settings)
    if checkpoint is None:
        if not (recorded or k and algo and folder.holds_only_a_run()):
            return None
        checkpoint = _initial_checkpoint(spark, settings)
        if not recorded:
            folder.save_settings(asdict(settings))
    elif not checkpoint.model and not (recorded and checkpoint[:2] == (LLOYD, 0)):
        return None
    if checkpoint.is_fitted and folder.assignments.is_finished():
        return checkpoint.step
    lines = read_lines(spark, input_path)
    _check_input_unchanged(lines, folder, checkpoint, settings.dim)
    folder.set_aside(folder.assignments)
    folder.set_aside(folder.quarantine)
    fit = _finish_run(lines, folder, settings, checkpoint).fit
    return fit.n_iter + (checkpoint.step if checkpoint.phase == LLOYD else 0)


def compute_run_totals(spark: SparkSession, output: str) -> RunTotals:
    """Compute a completed run's totals from `output`, regardless of how often it was resumed."""
    folder = RunFolder(spark, output)
    if not (
        folder.assignments.is_finished() and (steps := folder.finished_steps(LLOYD))
    ):
        raise FileNotFoundError(f"no finished run in {output}")
    return RunTotals(
        n_lines=read_lines(spark, folder.assignments.path).count(),
        n_rejected=spark.read.parquet(folder.quarantine.path).count(),
        n_clusters=len(
            folder.load_model(LLOYD, steps[-1], folder.settings().get("dim", 2))
        ),
        n_iter=steps[-1],
    )


def run_history(spark: SparkSession, output: str, columns: Axes = XY) -> DataFrame:
    """Return a run's completed models as `phase, step, cluster_id`, coordinates and `n_points`.

    `n_points` is the number of points averaged in that iteration, and is null for initialization.
    """
    folder = RunFolder(spark, output)
    rows = [
        (LLOYD, step, cluster_id, int(cluster.weight))
        for step in folder.finished_steps(LLOYD)
        for cluster_id, cluster in folder.clusters(step).items()
    ]
    sizes = create_local_dataframe(
        spark, rows, "phase string, step int, cluster_id int, n_points bigint"
    )
    join_keys = ["phase", "step", "cluster_id"]
    models = saved_models(read_run_lines(spark, output), columns)
    return models.join(sizes, join_keys, "left").select(
        *join_keys, *columns, "n_points"
    )


def draw_start(
    spark: SparkSession,
    input_path: str,
    output: str,
    k: int,
    seed: int = DEFAULT_SEED,
    dim: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Sample one line from each of `k` random buckets and save them in `<output>/model`.

    Returns `cluster_id, line, center`. Lines are saved verbatim, except that tabs around the
    coordinates are stripped because a tab terminates the coordinates in the model format.
    """
    validate_k(k)
    lines = read_lines(spark, input_path)
    folder = RunFolder.create(spark, output)
    sampled = sample_per_bucket(
        _screen(lines, folder, dim, strict).lines.rows, ["line"], k, seed
    )
    rows = collect_centroids(
        parse_points(sampled, dim).select("bucket", "line", "features"), dim
    )
    centroid_texts = {row.bucket: _strip_coordinate_tabs(row.line, dim) for row in rows}
    write_centroid_texts(spark, centroid_texts, folder.model.path)
    return create_local_dataframe(
        spark, sorted(rows), "cluster_id int, line string, center array<double>"
    )


def extend_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    seed: int = DEFAULT_SEED,
    dim: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Add a centroid to a saved model by distance-weighted sampling, and write `<output>/model`.

    Returns `cluster_id, center, is_new` and `total_weight`, the sum of the sampling weights. No
    centroid is added if the model is empty or every point coincides with a centroid.
    """
    lines = read_lines(spark, input_path)
    old_model = load_model(spark, model_path, dim, strict)
    folder = RunFolder.create(spark, output)
    points, axes = _screen(lines, folder, dim, strict).lines.as_columns()
    model, total_weight = old_model, 0.0
    if old_model:
        distances = nearest_distance(points, old_model, axes)
        next_id = max(old_model) + 1
        sampled, total_weight = sample_by_weight(
            distances, axes, "distance", derive_salt(seed, next_id)
        )
        model = Model({**old_model, next_id: sampled}) if sampled else old_model
    write_centroids(spark, model, folder.model.path)
    rows = [
        (i, center, i not in old_model, total_weight) for i, center in model.items()
    ]
    schema = "cluster_id int, center array<double>, is_new boolean, total_weight double"
    return create_local_dataframe(spark, rows, schema)


def update_model(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    tol: float,
    dim: int = 2,
    strict: bool = False,
) -> Step:
    """Run one Lloyd iteration from a saved model and save the new centroids in `<output>/model`."""
    validate_stopping_criteria(tol, None)
    lines = read_lines(spark, input_path)
    old_model = load_model(spark, model_path, dim, strict)
    folder = RunFolder.create(spark, output)
    points = _screen(lines, folder, dim, strict).lines
    step = lloyd_step(points.rows, old_model, tol, points.axes)
    write_centroids(spark, step.model, folder.model.path)
    logger.info(
        "%d of %d centroids moved more than %s", step.n_moved, len(step.model), tol
    )
    return step


def label_lines(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    output: str,
    dim: int = 2,
    strict: bool = False,
) -> RunFolder:
    """Label every parseable line using a saved model and write `<output>/assignments`.

    Lines with NaN, infinite or overflowing coordinates are kept, with cluster id -1.
    """
    lines = read_lines(spark, input_path)
    model = load_model(spark, model_path, dim, strict)
    folder = RunFolder.create(spark, output)
    parsed = parse_points(lines, dim)
    axes = vector_axes("features", dim)
    is_malformed = col("status") == MALFORMED
    # Group malformed lines separately so one scan yields both cluster sizes and quarantine rows.
    rejected = when(is_malformed, struct(*lines.columns, "status")).alias("rejected")
    with ScratchFolder(spark) as scratch:
        counts = (
            label_points(parsed, model, axes).groupBy(rejected, "cluster_id").count()
        )
        counts = scratch.materialize(counts)
        _quarantine(
            counts.dropna(subset="rejected").select("rejected.*"), folder, strict
        )
        sizes = dict(counts.filter(isnull("rejected")).drop("rejected").collect())
    _write_labels(Points(parsed.filter(~is_malformed), axes), model, sizes, folder)
    return folder


def _initial_checkpoint(spark: SparkSession, settings: RunSettings) -> _Checkpoint:
    if settings.start is None:
        return _Checkpoint()
    return _Checkpoint(
        model=load_model(spark, settings.start, settings.dim, settings.strict)
    )


def _load_checkpoint(folder: RunFolder, settings: RunSettings) -> _Checkpoint | None:
    for phase in (LLOYD, INIT) if settings.draws_by_distance else (LLOYD,):
        if steps := folder.finished_steps(phase):
            step = steps[-1]
            # An empty model is expected for empty input, so skip strict validation in that case.
            is_empty_input = folder.made_from(phase, step) == EMPTY_INPUT_DIGEST
            model = folder.load_model(
                phase, step, settings.dim, settings.strict and not is_empty_input
            )
            is_complete = settings.iterations_left(step) == 0 or folder.has_converged(
                step, settings.tol
            )
            return _Checkpoint(
                phase, step, model, phase == LLOYD and (is_complete or not model)
            )
    return None


def _check_input_unchanged(
    lines: DataFrame, folder: RunFolder, checkpoint: _Checkpoint, dim: int
) -> None:
    if (saved_digest := folder.made_from(checkpoint.phase, checkpoint.step)) is None:
        return
    current_digest = InputDigest(
        *parse_points(lines, dim).agg(*_good_lines_digest()).first()
    )
    if current_digest != saved_digest:
        raise ChangedInputError(
            f"the input has changed since the run's last model was saved ({saved_digest.n_lines} good "
            f"lines then, {current_digest.n_lines} now); to go on with it, begin a new run with the start "
            f"{folder.model_folder(checkpoint.phase, checkpoint.step).path}"
        )


def _good_lines_digest() -> list[Column]:
    return digest_aggregates(when(col("status") == GOOD, xxhash64("line")))


def _finish_run(
    lines: DataFrame, folder: RunFolder, settings: RunSettings, checkpoint: _Checkpoint
) -> RunReport:
    """Run the stages after `checkpoint`. The report's fit includes only this call's iterations."""
    phase, step, model, is_fitted = checkpoint
    validated = _screen(lines, folder, settings.dim, settings.strict)
    folder = RunFolder(folder.spark, folder.root.path, validated.digest)
    with _cache_points(
        validated.lines, settings.draws_by_distance and not is_fitted
    ) as points:
        if phase == INIT:
            if settings.draws_by_distance:
                model = init_with_checkpoints(points, folder, step + 1, model, settings)
            elif settings.start is None:
                model = _init_random_model(points, settings.k, settings.seed)
            folder.save_model(LLOYD, step := 0, model)
        fit = (
            Fit(model)
            if is_fitted
            else fit_with_checkpoints(points, folder, step, model, settings)
        )
        model = fit.model or model
        sizes = _count_members(points, model)
    _write_labels(validated.lines, model, sizes, folder)
    return RunReport(fit, sizes, validated.n_rejected)


def _screen(lines: DataFrame, folder: RunFolder, dim: int, strict: bool) -> _Input:
    """Quarantine invalid lines and return the valid ones, computing their digest in the same scan.

    The valid lines are not cached: they are read only a few times, so reparsing is cheaper.
    """
    parsed = parse_points(lines, dim).drop("extra")
    is_valid = col("status") == GOOD
    observed = parsed.drop("features").observe(
        observation := Observation(), *_good_lines_digest()
    )
    n_rejected = _quarantine(observed.filter(~is_valid), folder, strict)
    valid_points = Points(parsed.filter(is_valid), vector_axes("features", dim))
    return _Input(valid_points, InputDigest(**observation.get), n_rejected)


def _quarantine(rejected: DataFrame, folder: RunFolder, strict: bool) -> int:
    observation = Observation()
    quarantined = materialize(
        rejected.observe(observation, count("*").alias("n")), folder.quarantine.path
    )
    if (n_rejected := observation.get["n"]) and strict:
        example = quarantined.first()
        raise BadLinesError(
            f"{n_rejected} bad lines, such as {example.line!r} in {example.file_name}"
        )
    return n_rejected


@contextmanager
def _cache_points(lines: Points, with_ids: bool) -> Iterator[Points]:
    """Cache the parsed coordinates. A shuffle is needed only when `with_ids` is set.

    With ids, each weighted sample takes one scan instead of two, which amortizes the deduplication
    shuffle over initialization. The shuffle's result is materialized so it is never recomputed.
    """
    if not with_ids:
        with cached_coordinates(lines.rows, lines.axes) as cached:
            yield Points(*cached)
        return
    df, axes = lines.as_columns()
    with ScratchFolder(df.sparkSession) as scratch:
        deduplicated = scratch.materialize(count_duplicates(df, *axes))
        with cached_coordinates(deduplicated, axes, "point_id", "copies") as cached:
            yield Points(*cached, "copies")


def _init_random_model(points: Points, k: int, seed: int) -> Model:
    df, axes = points.as_columns()
    sampled = sample_per_bucket(df, axes, k, seed).selectExpr(
        "bucket", vector_sql(axes)
    )
    return Model(collect_centroids(sampled, len(axes)))


def _count_members(points: Points, model: Model) -> dict[int, int]:
    step = lloyd_step(points.rows, model, 0.0, points.axes, points.weight)
    return {
        cluster_id: int(cluster.weight) for cluster_id, cluster in step.clusters.items()
    }


def _strip_coordinate_tabs(line: str, dim: int) -> str:
    tokens = line.split(" ", dim)
    return " ".join(
        [*(token.replace("\t", "") for token in tokens[:dim]), *tokens[dim:]]
    )


def _write_labels(
    lines: Points, model: Model, sizes: Mapping[int, int], folder: RunFolder
) -> None:
    """Write assignments. The key includes the file split so duplicate lines spread across tasks."""
    keyed = lines.rows.withColumn(
        "key", xxhash64("file_name", "split_start", "features")
    )
    labelled = label_points(keyed, model, lines.axes)
    write_assignments(labelled, folder.assignments.path, "line", "key", sizes)
