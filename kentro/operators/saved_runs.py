"""Bulk auditing of the model folders of saved runs.

`lines` has one row per line of each file: `line_id`, the folder's `output_path`, `phase` and
`step`, `file_name`, and `line` (null for an empty file). `read_run_lines` builds this DataFrame
from run folders. A row with a null phase belongs to no model and only records that its run exists.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    regexp_extract,
    struct,
    try_add,
    when,
)

from kentro.functions.geometry import XY
from kentro.operators.joins import join_skewed
from kentro.operators.lloyd import centroid_shift, count_moved
from kentro.sources.folders import SUCCESS_MARKER
from kentro.sources.run_folder import CONVERGED_MARKER, INIT, LLOYD
from kentro.sources.text import GOOD, parse_centroids

FOLDER_KEYS = ["output_path", "phase", "step"]


def summarize_folders(lines: DataFrame) -> DataFrame:
    """Return each folder's `n_lines` and whether it is `finished` (has a success marker)."""
    is_finished = bool_or(col("file_name") == SUCCESS_MARKER)
    by_folder = lines.dropna(subset="phase").groupBy(*FOLDER_KEYS)
    return by_folder.agg(count("line").alias("n_lines"), is_finished.alias("finished"))


def check_folders(lines: DataFrame) -> DataFrame:
    """Report whether each folder would load in strict mode (`model_ok`), and its first bad line."""
    is_bad = isnotnull("line") & (col("status") != GOOD)
    first_bad = F.min(when(is_bad, struct("line_id", "file_name", "line")))
    folder_stats = (
        parse_centroids(lines.dropna(subset="phase"))
        .groupBy(*FOLDER_KEYS)
        .agg(
            bool_or(col("file_name").eqNullSafe(SUCCESS_MARKER)).alias("finished"),
            count("line").alias("n_lines"),
            count_if(is_bad).alias("n_bad"),
            first_bad["file_name"].alias("first_bad_file"),
            first_bad["line"].alias("first_bad_line"),
            count_distinct("cluster_id").cast("int").alias("n_centroids"),
        )
    )
    return folder_stats.withColumn(
        "model_ok", expr("finished AND n_bad = 0 AND n_centroids > 0")
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that do not parse as a valid centroid, with their `status`."""
    parsed = parse_centroids(lines.filter(isnotnull("line")))
    return parsed.filter(col("status") != GOOD).drop("center", "cluster_id")


def saved_models(lines: DataFrame, columns: Sequence[str] = XY) -> DataFrame:
    """Return finished folders' centroids, keeping the last of each id's `n_lines` valid lines."""
    return join_skewed(
        _centroids(lines, columns), _finished_folders(lines), FOLDER_KEYS, "left_semi"
    )


def step_shifts(lines: DataFrame) -> DataFrame:
    """Compute how far each centroid moved between consecutive finished iterations."""
    return _compute_shifts(saved_models(lines.filter(col("phase") == LLOYD)))


def find_dropped_centroids(lines: DataFrame) -> DataFrame:
    """Find centroids dropped between consecutive finished iterations, with their last position."""
    lloyd_lines = lines.filter(col("phase") == LLOYD)
    models = saved_models(lloyd_lines)
    missing = _increment_step(models).join(
        models, [*FOLDER_KEYS, "cluster_id"], "left_anti"
    )
    dropped = join_skewed(
        missing, _finished_folders(lloyd_lines), FOLDER_KEYS, "left_semi"
    )
    return dropped.drop("phase", "n_lines")


def run_status(lines: DataFrame, tol: float) -> DataFrame:
    """Return each run's `last_step`, its `n_clusters`, and whether it converged within `tol`.

    Unless the previous step is also finished, `n_moved` is null and `converged` is false.
    Only the lines of those two steps are parsed.
    """
    is_marker = (col("phase") == LLOYD) & (col("file_name") == SUCCESS_MARKER)
    last_step = F.max(when(is_marker, col("step")))
    runs = lines.groupBy("output_path").agg(last_step.alias("last_step"))
    recent_lines = join_skewed(
        lines.filter(col("phase") == LLOYD), runs, "output_path"
    ).filter("last_step - bigint(step) IN (0, 1)")
    models = _centroids(recent_lines, XY, "last_step")
    cluster_counts = models.filter("step = last_step").groupBy("output_path").count()
    moved_counts = count_moved(_compute_shifts(models), tol, ["output_path"]).drop(
        "converged"
    )
    comparable_runs = (
        recent_lines.filter(is_marker & (col("step") < col("last_step")))
        .select("output_path", lit(True).alias("comparable"))
        .distinct()
    )
    n_moved = when(col("comparable"), coalesce("n_moved", lit(0)))
    n_clusters = when(isnotnull("last_step"), coalesce("count", lit(0)))
    for run_stats in (cluster_counts, moved_counts, comparable_runs):
        runs = runs.join(run_stats, "output_path", "left")
    return runs.select(
        "output_path",
        "last_step",
        n_clusters.cast("int").alias("n_clusters"),
        n_moved.alias("n_moved"),
        n_moved.eqNullSafe(0).alias("converged"),
    )


def find_resume_points(
    lines: DataFrame, max_iter: int, tol: float = math.inf
) -> DataFrame:
    """Return the `phase` and `step` from which `resume` would continue each run, and its `action`.

    The action is `draw_start` if no model is finished, `give_up` if the model has no centroids,
    `finish_start` if initialization is incomplete, `iterate` while there are `iterations_left` of
    `max_iter`, and otherwise `label`. A model marked as converged within `tol` (any tolerance by
    default) goes straight to `label`.

    Resuming in strict mode would fail on the model's `first_bad_line`. `n_repeats` counts lines
    overridden by a later line with the same id. Only the models to resume from are parsed.
    """
    is_marker = col("phase").isin(INIT, LLOYD) & (col("file_name") == SUCCESS_MARKER)
    checkpoint = struct((col("phase") == LLOYD).alias("is_started"), "phase", "step")
    marker_tol = regexp_extract("file_name", rf"\A{CONVERGED_MARKER}(.*)", 1).try_cast(
        "double"
    )
    run_checkpoints = lines.groupBy("output_path").agg(
        F.max(when(is_marker, checkpoint)).alias("last"),
        collect_set(when(marker_tol <= tol, checkpoint)).alias("settled"),
    )
    converged = array_contains("settled", col("last")).alias("converged")
    runs = run_checkpoints.select("output_path", "last.phase", "last.step", converged)
    models = check_folders(join_skewed(lines, runs, FOLDER_KEYS, "left_semi"))
    completed_iterations = when(
        col("phase") == LLOYD, col("step").cast("long")
    ).otherwise(0)
    action = (
        when(isnull("phase"), "draw_start")
        .when(col("n_centroids") == 0, "give_up")
        .when(col("phase") == INIT, "finish_start")
        .when((completed_iterations < max_iter) & ~col("converged"), "iterate")
        .otherwise("label")
    )
    return runs.join(models, FOLDER_KEYS, "left").select(
        *FOLDER_KEYS,
        action.alias("action"),
        greatest(max_iter - completed_iterations, lit(0)).alias("iterations_left"),
        *(
            "n_centroids",
            expr("n_lines - n_bad - n_centroids AS n_repeats"),
            "first_bad_line",
        ),
    )


def _finished_folders(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(col("file_name") == SUCCESS_MARKER).select(*FOLDER_KEYS).distinct()
    )


def _centroids(lines: DataFrame, columns: Sequence[str], *extra_keys: str) -> DataFrame:
    latest_coords = [
        max_by(col("center")[i], "line_id").alias(name)
        for i, name in enumerate(columns)
    ]
    return (
        parse_centroids(lines, len(columns))
        .filter(col("status") == GOOD)
        .groupBy(*FOLDER_KEYS, *extra_keys, "cluster_id")
        .agg(*latest_coords, count("*").alias("n_lines"))
    )


def _increment_step(models: DataFrame) -> DataFrame:
    return models.withColumn("step", try_add("step", lit(1)))


def _compute_shifts(models: DataFrame) -> DataFrame:
    return centroid_shift(
        models, _increment_step(models), ["output_path", "step", "cluster_id"]
    )
