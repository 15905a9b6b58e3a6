"""Read folders of text files into the line tables audited by `input_checks` and `saved_runs`.

In these tables, `line_id` is a unique struct that sorts lines by file and then by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, struct

from kentro.frames import create_local_dataframe
from kentro.sources.folders import SUCCESS_MARKER, Folder
from kentro.sources.run_folder import CONVERGED_MARKER, SETTINGS_FILE, RunFolder
from kentro.sources.text import read_lines

_SCHEME_AND_HOST_PATTERN = r"\A[^/]*(?://[^/]*)?"
_FILE_PATH_PATTERN = rf"{_SCHEME_AND_HOST_PATTERN}(.*)/([^/]*)\z"
_MODEL_PATH_PATTERN = (
    rf"{_SCHEME_AND_HOST_PATTERN}(.*)/centroids/phase=(\w+)/step=(-?\d+)/([^/]*)\z"
)


def read_input_lines(spark: SparkSession, input_glob: str) -> DataFrame:
    """Read `line_id, input_path, file_name, line` from the input folders matching a glob."""
    return read_lines(spark, input_glob).select(
        _line_sort_key(),
        *_extract_path_parts(_FILE_PATH_PATTERN, "input_path", "file_name"),
        "line",
    )


def read_run_lines(spark: SparkSession, output_glob: str) -> DataFrame:
    """Read `line_id, output_path, phase, step, file_name, line` from the runs matching a glob.

    Spark's readers skip success and convergence markers, so these are listed separately with a
    null line. Each run's settings file is listed the same way, with a null phase and step, so that
    runs without a model still appear. Raises `FileNotFoundError` if no folder matches.
    """
    runs = RunFolder(spark, output_glob)
    if not runs.root.matches_any():
        raise FileNotFoundError(f"no folder matches {output_glob}")
    model_glob = runs.model_folder("*", "*")
    markers_df = _list_files(model_glob / f"{{{SUCCESS_MARKER},{CONVERGED_MARKER}*}}")
    lines_df = read_lines(spark, [model_glob.path] if model_glob.matches_any() else [])
    files_df = lines_df.unionByName(markers_df)
    path_cols = _extract_path_parts(
        _MODEL_PATH_PATTERN, "output_path", "phase", "step", "file_name"
    )
    models_df = files_df.select(_line_sort_key(), *path_cols, "line").withColumn(
        "step", col("step").cast("int")
    )
    settings_df = _list_files(runs.root / SETTINGS_FILE).select(
        _line_sort_key(),
        *_extract_path_parts(_FILE_PATH_PATTERN, "output_path", "file_name"),
    )
    return models_df.unionByName(settings_df, allowMissingColumns=True)


def _list_files(pattern: Folder) -> DataFrame:
    """Return one row per matching file, with a null `line`."""
    files_df = create_local_dataframe(
        pattern.spark, zip(pattern.matches()), "file_name string"
    )
    return files_df.selectExpr(
        "*",
        "bigint(null) AS split_start",
        "bigint(null) AS line_id",
        "string(null) AS line",
    )


def _line_sort_key() -> Column:
    return struct("file_name", "split_start", "line_id").alias("line_id")


def _extract_path_parts(pattern: str, *names: str) -> list[Column]:
    return [
        regexp_extract("file_name", pattern, i).alias(n) for i, n in enumerate(names, 1)
    ]
