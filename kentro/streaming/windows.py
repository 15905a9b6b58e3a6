"""Event-time window aggregations that are updated when late readings arrive."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, window

from kentro.model import Model
from kentro.operators.assign import label_points, nearest_distance
from kentro.sources.keyed_table import KeyedTable
from kentro.streaming.feed import ExactlyOnceJob


class ClusterWindows(ExactlyOnceJob):
    """Aggregates the reading count and mean location per cluster and tumbling window.

    Also counts the readings received more than `late_after` after their event time.
    """

    required = ("event_time",)
    logged = ("reading_id", "event_time", "received_at", "x", "y")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        length: timedelta,
        late_after: timedelta,
    ):
        super().__init__(spark, path, model)
        self.length = length
        self.late_after = late_after
        self.totals = self._table(
            "windows",
            "window_start timestamp, cluster_id int, n_readings bigint, n_late bigint, "
            "sum_x double, sum_y double",
            "window_start",
            "cluster_id",
        )

    def read(self) -> DataFrame:
        mean_exprs = ("sum_x / n_readings AS mean_x", "sum_y / n_readings AS mean_y")
        return self.totals.read().selectExpr(
            *self.totals.keys, "n_readings", "n_late", *mean_exprs
        )

    def _apply_new(
        self, new_readings: DataFrame, days: list[str], batch_id: int
    ) -> None:
        delay = unix_micros("received_at") - unix_micros("event_time")
        increments = (
            label_points(new_readings, self.model)
            .withColumn("window_start", _window_start(self.length, self.length))
            .groupBy("window_start", "cluster_id")
            .agg(
                count("*").alias("n_readings"),
                count_if(delay > self.late_after // timedelta(microseconds=1)).alias(
                    "n_late"
                ),
                F.sum("x").alias("sum_x"),
                F.sum("y").alias("sum_y"),
            )
        )
        _upsert_totals(self.totals, increments, batch_id)


class DriftAlerts(ExactlyOnceJob):
    """Flags sliding windows where the fraction of readings beyond `radius` exceeds `share`.

    An alert is deleted if later readings bring the fraction back to `share` or below.
    """

    required = ("event_time",)
    logged = ("reading_id", "event_time", "received_at", "x", "y")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        model: Model,
        length: timedelta,
        slide: timedelta,
        radius: float,
        share: Fraction,
    ):
        super().__init__(spark, path, model)
        self.length = length
        self.slide = slide
        self.radius = radius
        self.share = share
        schema = "window_start timestamp, n_readings bigint, n_far bigint"
        self.totals = self._table("windows", schema, "window_start")
        self.alerts = self._table("alerts", schema, "window_start")

    def read(self) -> DataFrame:
        return self.alerts.read()

    def _apply_new(
        self, new_readings: DataFrame, days: list[str], batch_id: int
    ) -> None:
        is_outlier = col("distance") > self.radius
        increments = (
            nearest_distance(new_readings, self.model)
            .withColumn("window_start", _window_start(self.length, self.slide))
            .groupBy("window_start")
            .agg(count("*").alias("n_readings"), count_if(is_outlier).alias("n_far"))
        )
        _upsert_totals(self.totals, increments, batch_id)
        within_threshold = (
            col("n_far") * self.share.denominator
            <= col("n_readings") * self.share.numerator
        )
        self.alerts.upsert(
            self.totals.changes(batch_id),
            delete_where=within_threshold,
            version=batch_id,
        )


def _window_start(length: timedelta, slide: timedelta) -> Column:
    """Return the window start, aligned to UTC midnight regardless of the session time zone."""
    intervals = (
        f"{duration // timedelta(microseconds=1)} microseconds"
        for duration in (length, slide)
    )
    return window("event_time", *intervals)["start"]


def _upsert_totals(totals: KeyedTable, increments: DataFrame, batch_id: int) -> None:
    """Add `increments` to the stored totals, rewriting only the windows affected by the batch."""
    stored_totals = totals.read().join(increments, totals.keys, "left_semi")
    sum_exprs = [F.sum(name).alias(name) for name in totals.values]
    totals.upsert(
        increments.unionByName(stored_totals).groupBy(*totals.keys).agg(*sum_exprs),
        version=batch_id,
    )
