"""Parquet input tables for the built-in jobs, stored at `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kentro.functions.geometry import in_range, vector_axes, vector_in_range
from kentro.model import Model

SCHEMAS = {
    "points": "point_id bigint, set_id bigint, x double, y double, weight double, tag string",
    "point_lines": "line_id bigint, input_path string, file_name string, line string",
    "point_changes": (
        "change_id bigint, point_id bigint, changed_at timestamp, deleted boolean, "
        "x double, y double"
    ),
    "point_feed": (
        "reading_id bigint, source_id bigint, event_time timestamp, received_at timestamp, "
        "x double, y double"
    ),
    "feature_vectors": "vector_id bigint, features array<double>, class_label string",
    "centroid_lines": (
        "line_id bigint, output_path string, phase string, step int, file_name string, line string"
    ),
    "model_centroids": "model_name string, cluster_id int, x double, y double",
    "start_centroids": "start_name string, cluster_id int, x double, y double",
    "set_centroids": "set_id bigint, cluster_id int, x double, y double",
    "vector_centroids": "model_name string, cluster_id int, center array<double>",
    "run_requests": (
        "run_id bigint, input_path string, output_path string, k string, tol string, algo string"
    ),
}

FEATURE_DIM = 16
FEATURE_AXES = vector_axes("features", FEATURE_DIM)
FEATURE_CENTER_AXES = vector_axes("center", FEATURE_DIM)

# Names of the production model and its planned replacement.
LIVE_MODEL = "live"
NEXT_MODEL = "next"

# Approximate input bytes per micro-batch when processing a backlog.
STREAM_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, with its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = STREAM_BATCH_BYTES
) -> DataFrame:
    """Read a table's files as a stream, including those that are added later."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The file source requires a directory or glob; the braces let it accept a single file too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def read_valid_points(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `columns`, x and y for points whose coordinates are in range."""
    return (
        read_table(spark, data_dir, "points")
        .filter(in_range())
        .select(*columns, "x", "y")
    )


def read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feature vectors that are complete and in range."""
    vectors_df = read_table(spark, data_dir, "feature_vectors")
    return vectors_df.filter(vector_in_range("features", FEATURE_DIM))


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed readings whose coordinates are in range.

    Redeliveries are exact duplicates. Deduplicating on all columns preserves predicate pushdown.
    """
    return read_table(spark, data_dir, "point_feed").filter(in_range()).distinct()


def load_centroids(
    spark: SparkSession, data_dir: str, name: str, table: str = "model_centroids"
) -> DataFrame:
    """Return the named model's centroids as a DataFrame, with no size limit."""
    return read_table(spark, data_dir, table).filter(col("model_name") == name)


def load_model(spark: SparkSession, data_dir: str, name: str = LIVE_MODEL) -> Model:
    """Load a model from `model_centroids`, defaulting to the live model."""
    return Model.from_frame(load_centroids(spark, data_dir, name))


def load_vector_model(spark: SparkSession, data_dir: str, name: str) -> Model:
    """Load a model from `vector_centroids`."""
    centroids_df = load_centroids(spark, data_dir, name, "vector_centroids")
    return Model.from_frame(centroids_df, FEATURE_CENTER_AXES)


def load_initial_model(spark: SparkSession, data_dir: str, name: str = "main") -> Model:
    """Load an initial model from `start_centroids`."""
    centroids_df = read_table(spark, data_dir, "start_centroids")
    return Model.from_frame(centroids_df.filter(col("start_name") == name))
