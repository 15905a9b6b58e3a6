"""Jobs that read a table's files as a stream and process all available data.

When rerun with the same `output`, each job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from kentro.sources.scratch import new_path
from kentro.sources.tables import load_model, stream_table
from kentro.streaming.decay import DecayingModel
from kentro.streaming.lines import LineLabeller
from kentro.streaming.tracking import ClusterTransitions, LatestCluster
from kentro.streaming.windows import ClusterWindows, DriftAlerts


def stream_label_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label incoming text points with the live model and quarantine invalid lines."""
    job = LineLabeller(
        spark, output or new_path(spark, "lines"), load_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "point_lines"))


def stream_cluster_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each cluster's hourly size and mean, and count readings over two hours late."""
    job = ClusterWindows(
        spark,
        output or new_path(spark, "windows"),
        load_model(spark, data_dir),
        length=timedelta(hours=1),
        late_after=timedelta(hours=2),
    )
    return job.catch_up(stream_table(spark, data_dir, "point_feed"))


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on six-hour sliding windows where over 5% of readings are far from every centroid."""
    job = DriftAlerts(
        spark,
        output or new_path(spark, "alerts"),
        load_model(spark, data_dir),
        length=timedelta(hours=6),
        slide=timedelta(hours=3),
        radius=20.0,
        share=Fraction(1, 20),
    )
    return job.catch_up(stream_table(spark, data_dir, "point_feed"))


def stream_kmeans_decay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run streaming k-means from the live model, halving the weight of past data every day."""
    model = load_model(spark, data_dir)
    job = DecayingModel(spark, output or new_path(spark, "decay"), model, decay=0.5)
    return job.catch_up(stream_table(spark, data_dir, "point_feed"))


def stream_latest_cluster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each source's latest cluster assignment."""
    job = LatestCluster(
        spark, output or new_path(spark, "latest"), load_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "point_feed"))


def stream_cluster_transitions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit a row each time a source transitions from one cluster to another."""
    model = load_model(spark, data_dir)
    job = ClusterTransitions(spark, output or new_path(spark, "transitions"), model)
    return job.catch_up(stream_table(spark, data_dir, "point_feed"))
