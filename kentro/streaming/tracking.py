"""Tracking of each source's cluster assignments, ordered by event time and then reading id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    collect_set,
    explode,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from kentro.frames import create_local_dataframe
from kentro.model import Model
from kentro.operators.assign import label_points
from kentro.operators.joins import join_skewed
from kentro.sources.scratch import ScratchFolder
from kentro.streaming.feed import ExactlyOnceJob, FeedJob

_ORDER_COLUMNS = ["event_time", "reading_id"]
_VISIT_COLUMNS = [*_ORDER_COLUMNS, "cluster_id"]
_VISIT_TYPE = "struct<event_time: timestamp, reading_id: bigint, cluster_id: int>"
_SOURCE_DAY_KEYS = ["source_id", "day"]
_DAY_BOUNDARIES_SCHEMA = f"source_id bigint, visit {_VISIT_TYPE}, day string"


class LatestCluster(FeedJob):
    """Keeps the latest reading for each source. Duplicate and late readings have no effect."""

    required = ("source_id", "event_time")

    def __init__(self, spark: SparkSession, path: str, model: Model):
        super().__init__(spark, path, model)
        schema = (
            "source_id bigint, reading_id bigint, event_time timestamp, cluster_id int"
        )
        self.latest = self._table("latest", schema, "source_id")

    def read(self) -> DataFrame:
        return self.latest.read()

    def _apply(self, readings: DataFrame, batch_id: int) -> None:
        self.latest.upsert_newer(
            label_points(readings, self.model), _ORDER_COLUMNS, version=batch_id
        )


class ClusterTransitions(ExactlyOnceJob):
    """Tracks readings whose cluster differs from that of the source's previous reading.

    A late reading can insert, update or delete a transition, but only for itself and the next
    reading. Its neighbours are looked up in the source's logged readings for the same day, falling
    back to the first and last readings of the source's adjacent days. Each source's days are indexed
    in one row, and the boundary readings are partitioned by day, so a batch reads only the days
    adjacent to its own, regardless of the length of the history.
    """

    required = ("source_id", "event_time")
    clock = "event_time"
    logged = ("source_id", *_VISIT_COLUMNS)

    def __init__(self, spark: SparkSession, path: str, model: Model):
        super().__init__(spark, path, model)
        self.transitions = self._table(
            "transitions",
            "reading_id bigint, source_id bigint, event_time timestamp, from_id int, to_id int",
            "reading_id",
        )
        self.source_days = self._table(
            "days", "source_id bigint, days array<string>", "source_id"
        )
        self._day_ends = self.folder / "ends"

    def read(self) -> DataFrame:
        return self.transitions.read()

    def _apply(self, readings: DataFrame, batch_id: int) -> None:
        super()._apply(label_points(readings, self.model), batch_id)

    def _apply_new(
        self, new_readings: DataFrame, days: list[str], batch_id: int
    ) -> None:
        affected_keys = new_readings.select(*_SOURCE_DAY_KEYS).distinct()
        logged_readings = self._earlier(new_readings, days, batch_id)
        same_day = join_skewed(
            logged_readings, affected_keys, _SOURCE_DAY_KEYS, "left_semi"
        ).distinct()
        with ScratchFolder(self.spark) as scratch:
            day_index = scratch.materialize(self._calendars(affected_keys))
            existing_readings = same_day.unionByName(self._nearest_ends(day_index))
            visits = new_readings.withColumn("is_new", lit(True)).unionByName(
                existing_readings.withColumn("is_new", lit(False))
            )
            updates = (
                _with_previous_reading(scratch.materialize(_slice(visits)))
                .selectExpr(
                    "*", "previous.cluster_id AS from_id", "cluster_id AS to_id"
                )
                .filter("if(is_new, from_id != to_id, previous.is_new)")
            )
            self.transitions.upsert(updates, expr("from_id = to_id"), batch_id)
            # Only each day's min and max are used, so duplicate appends are harmless.
            boundaries = _get_first_and_last_visits(
                new_readings.withColumn("visit", struct(*_VISIT_COLUMNS))
            ).hint("rebalance", "day")
            boundaries.write.partitionBy("day").mode("append").parquet(
                self._day_ends.path
            )
            self.source_days.upsert(day_index, version=batch_id)

    def _calendars(self, affected_keys: DataFrame) -> DataFrame:
        """Return each affected source's days in this batch (`touched`) and all its sorted `days`."""
        batch_days = affected_keys.groupBy("source_id").agg(
            collect_set("day").alias("touched")
        )
        stored_days = self.source_days.read().join(batch_days, "source_id", "left_semi")
        all_days = sort_array(array_union(coalesce("days", "touched"), "touched"))
        return batch_days.join(stored_days, "source_id", "left").withColumn(
            "days", all_days
        )

    def _nearest_ends(self, day_index: DataFrame) -> DataFrame:
        """Return the first and last readings of each source's days adjacent to an affected day."""
        is_adjacent = (
            "arrays_overlap(touched, array(get(days, i - 1), get(days, i + 1)))"
        )
        adjacent_keys = day_index.selectExpr(
            "source_id",
            f"explode(array_except(filter(days, (_, i) -> {is_adjacent}), touched)) AS day",
        )
        days = [row.day for row in adjacent_keys.select("day").distinct().collect()]
        boundaries = create_local_dataframe(self.spark, [], _DAY_BOUNDARIES_SCHEMA)
        if days:
            reader = self.spark.read.schema(_DAY_BOUNDARIES_SCHEMA).option(
                "basePath", self._day_ends.path
            )
            boundaries = reader.parquet(
                *((self._day_ends / f"day={day}").path for day in days)
            )
        return _get_first_and_last_visits(
            boundaries.join(adjacent_keys, _SOURCE_DAY_KEYS, "left_semi")
        ).select(*_SOURCE_DAY_KEYS, "visit.*")


def _get_first_and_last_visits(visits: DataFrame) -> DataFrame:
    """Return the first and last `visit` for each source and day."""
    boundaries = array_distinct(array(F.min("visit"), F.max("visit"))).alias("ends")
    by_day = visits.groupBy(*_SOURCE_DAY_KEYS).agg(boundaries)
    return by_day.select(*_SOURCE_DAY_KEYS, explode("ends").alias("visit"))


def _slice(visits: DataFrame) -> DataFrame:
    """Range-partition the readings into even slices to spread a skewed source across tasks."""
    partitioned = visits.repartitionByRange("source_id", *_ORDER_COLUMNS)
    return partitioned.withColumn("slice", spark_partition_id())


def _with_previous_reading(partitioned: DataFrame) -> DataFrame:
    """Add a `previous` column holding the source's preceding reading.

    The last reading of each slice is copied into the next so that `lag` works across slices.
    """
    visit = struct(*_VISIT_COLUMNS, "is_new")
    overlap_rows = (
        partitioned.groupBy("source_id", "slice")
        .agg(F.max(visit).alias("last"))
        .withColumn(
            "slice",
            lead("slice").over(Window.partitionBy("source_id").orderBy("slice")),
        )
        .filter(isnotnull("slice"))
        .selectExpr("source_id", "slice", "last.*", "true AS is_lent")
    )
    original_rows = partitioned.selectExpr(
        "source_id", "slice", *_VISIT_COLUMNS, "is_new", "false AS is_lent"
    )
    slice_window = Window.partitionBy("source_id", "slice").orderBy(*_ORDER_COLUMNS)
    with_previous = original_rows.unionByName(overlap_rows).withColumn(
        "previous", lag(visit).over(slice_window)
    )
    return with_previous.filter("NOT is_lent")
