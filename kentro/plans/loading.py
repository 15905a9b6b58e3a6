"""Jobs that load, validate and save points and models in text format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from kentro.functions.geometry import unpack_center
from kentro.operators import saved_runs
from kentro.operators.input_checks import check_files
from kentro.plans import TOL
from kentro.sources import text
from kentro.sources.scratch import new_path
from kentro.sources.tables import read_table


def read_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Turn raw lines into the typed table `<output>/lines/status=good`, which keeps each raw line.

    Lines that cannot be clustered are quarantined beside it with their file, in a folder for each
    other status. Returns every line's status and, for good ones, its coordinates and trailing text.
    """
    path = f"{output or new_path(spark, 'read-points')}/lines"
    parsed_df = text.parse_points(read_table(spark, data_dir, "point_lines"))
    is_valid = col("status") == text.GOOD
    masked_columns = {name: when(is_valid, col(name)) for name in ("features", "extra")}
    typed_df = unpack_center(parsed_df.withColumns(masked_columns), column="features")
    typed_df.write.partitionBy("status").parquet(path)
    stored_df = spark.read.schema(typed_df.schema).parquet(path)
    return stored_df.select("line_id", "status", "x", "y", "extra")


def check_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which inputs pass strict validation, with each file's first invalid line."""
    return check_files(read_table(spark, data_dir, "point_lines"))


def check_model_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which model folders pass strict validation, with each folder's first invalid line."""
    return saved_runs.check_folders(read_table(spark, data_dir, "centroid_lines"))


def read_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the models from all completed folders into one typed table.

    Skipped lines and folders are reported in `<output>/bad_lines` and `<output>/unfinished_folders`.
    """
    output = output or new_path(spark, "read-centroids")
    lines = read_table(spark, data_dir, "centroid_lines")
    saved_runs.bad_lines(lines).write.parquet(f"{output}/bad_lines")
    saved_runs.summarize_folders(lines).filter("NOT finished").write.parquet(
        f"{output}/unfinished_folders"
    )
    return saved_runs.saved_models(lines)


def write_centroids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each stored model to a folder of text files, then read back and return the lines."""
    output = output or new_path(spark, "write-centroids")
    text.write_model_folders(
        read_table(spark, data_dir, "model_centroids"), output, "model_name"
    )
    return text.read_model_folders(spark, output, "model_name").drop("center")


def centroid_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each centroid moved between successive saved iterations of every run."""
    return saved_runs.step_shifts(read_table(spark, data_dir, "centroid_lines"))


def vanished_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the centroids dropped between saved iterations, leaving a run with fewer than k."""
    return saved_runs.find_dropped_centroids(
        read_table(spark, data_dir, "centroid_lines")
    )


def count_moved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved runs have converged, and the step from which the others must restart."""
    return saved_runs.run_status(read_table(spark, data_dir, "centroid_lines"), TOL)


def plan_restarts(spark: SparkSession, data_dir: str, max_iter: int = 10) -> DataFrame:
    """Report each saved run's resume point, remaining work, and whether strict loading would fail.

    `max_iter` limits a run's total iterations, including those already completed.
    """
    return saved_runs.find_resume_points(
        read_table(spark, data_dir, "centroid_lines"), max_iter
    )
