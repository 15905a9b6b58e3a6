"""Validate text input before a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kentro.operators.joins import join_skewed
from kentro.sources.scratch import materialize, new_path
from kentro.sources.text import GOOD, parse_points

FILE_KEYS = ["input_path", "file_name"]


def check_files(lines: DataFrame, dim: int = 2) -> DataFrame:
    """Count each file's invalid lines, report the first with its position, and flag valid inputs.

    `lines` has `input_path`, `file_name`, `line` and a unique `line_id` that increases within a
    file. The position is computed by counting preceding lines, which avoids sorting a file or
    moving it into a single task.
    """
    invalid_line_id = when(col("status") != GOOD, col("line_id"))
    line_counts = (
        parse_points(lines, dim)
        .groupBy(*FILE_KEYS)
        .agg(
            count("*").alias("n_lines"),
            count(invalid_line_id).alias("n_bad"),
            F.min(invalid_line_id).alias("first_bad_id"),
        )
    )
    file_stats = materialize(line_counts, new_path(lines.sparkSession, "file-counts"))
    invalid_files = file_stats.filter("n_bad > 0").select(*FILE_KEYS, "first_bad_id")
    leading_lines = join_skewed(lines, invalid_files, FILE_KEYS).filter(
        "line_id <= first_bad_id"
    )
    positions = leading_lines.groupBy("first_bad_id").agg(
        count("*").alias("first_bad_no")
    )
    first_invalid_lines = lines.join(
        positions, col("line_id") == col("first_bad_id")
    ).select(*FILE_KEYS, "first_bad_no", col("line").alias("first_bad_line"))
    input_status = file_stats.groupBy("input_path").agg(
        (F.sum("n_bad") == 0).alias("input_ok")
    )
    report = join_skewed(
        file_stats.join(first_invalid_lines, FILE_KEYS, "left"),
        input_status,
        "input_path",
    )
    return report.drop("first_bad_id")
