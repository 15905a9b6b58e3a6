"""Maintenance jobs for stored labels, totals and models. They are idempotent: rerunning with the
same input and `output` changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kentro.operators.discovery import CoverageRule, revise_weekly
from kentro.operators.promotion import refit_weekly
from kentro.operators.upkeep import LabelledPoints, daily_totals, open_totals_table
from kentro.plans import TOL
from kentro.sources.scratch import new_path
from kentro.sources.tables import (
    NEXT_MODEL,
    read_table,
    load_model,
    read_valid_points,
    read_valid_readings,
)


def merge_point_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change log into the labelled points table, running the initial load if needed."""
    table = LabelledPoints(spark, output or new_path(spark, "labelled-points"))
    model = load_model(spark, data_dir)
    if not table.exists():
        table.load(read_table(spark, data_dir, "points"), model)
    table.merge(read_table(spark, data_dir, "point_changes"), model)
    return table.read()


def refresh_cluster_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each cluster's end-of-day size and mean for every day that has changes."""
    totals = open_totals_table(spark, output or new_path(spark, "cluster-totals"))
    points, changes = (
        read_table(spark, data_dir, name) for name in ("points", "point_changes")
    )
    totals.upsert(daily_totals(points, changes, load_model(spark, data_dir)))
    return totals.read()


def relabel_on_model_swap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relabel stored points with the next model and report the transitions between clusters."""
    table = LabelledPoints(spark, output or new_path(spark, "labelled-points"))
    if not table.exists():
        table.load(
            read_valid_points(spark, data_dir, "point_id"), load_model(spark, data_dir)
        )
    return table.swap_model(load_model(spark, data_dir, NEXT_MODEL))


def refit_and_promote(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refit the live model weekly and promote refits that score better on the next week's data."""
    readings = read_valid_readings(spark, data_dir)
    model = load_model(spark, data_dir)
    return refit_weekly(
        readings, model, output or new_path(spark, "versions"), TOL, "received_at"
    )


def discover_and_retire_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each week, add centroids in dense regions of uncovered readings and retire empty clusters.

    A reading is uncovered if no centroid is within distance 20. Every week's model is published.
    """
    readings = read_valid_readings(spark, data_dir)
    model = load_model(spark, data_dir)
    coverage = CoverageRule(reach=20, cell_side=10, min_readings=3, min_share=0.005)
    versions_path = output or new_path(spark, "versions")
    return revise_weekly(readings, model, versions_path, coverage, "received_at")
