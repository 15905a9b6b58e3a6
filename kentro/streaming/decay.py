"""Streaming k-means with exponential decay to track drift in a feed."""

from __future__ import annotations

import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kentro.fit import Cluster
from kentro.frames import create_local_dataframe
from kentro.model import Model
from kentro.operators.lloyd import lloyd_step
from kentro.streaming.feed import ExactlyOnceJob


class _CentroidState(NamedTuple):
    """A centroid's intraday state, including its start-of-day position."""

    n_readings: int
    x: float
    y: float
    mass: float
    start_x: float
    start_y: float

    def next_morning(self, decay: float) -> _CentroidState:
        return _CentroidState(0, self.x, self.y, self.mass * decay, self.x, self.y)

    def absorb(self, cluster: Cluster) -> _CentroidState:
        mass = self.mass + cluster.n_points
        pairs = zip((self.x, self.y), cluster.center)
        x, y = (
            (self.mass * coord + cluster.n_points * mean) / mass
            for coord, mean in pairs
        )
        return self._replace(
            n_readings=self.n_readings + cluster.n_points, x=x, y=y, mass=mass
        )


class DecayingModel(ExactlyOnceJob):
    """Maintains a model snapshot for each UTC day on which readings were received.

    For each day, all masses are multiplied by `decay` and readings are assigned to the start-of-day
    centroids. Each centroid moves to the mass-weighted mean of its position and its assigned
    readings, and is never dropped. Late readings for an earlier day trigger a replay of later days.

    The model is saved after each day, tagged with the batch id. The output table also serves as
    the job's state, so an interrupted batch resumes after its last saved day.
    """

    logged = ("reading_id", "x", "y")

    def __init__(self, spark: SparkSession, path: str, model: Model, decay: float):
        super().__init__(spark, path, model)
        self.decay = decay
        self.models = self._table(
            "models",
            "day date, cluster_id int, n_readings bigint, x double, y double, mass double, "
            "start_x double, start_y double, batch bigint",
            "day",
            "cluster_id",
        )

    def read(self) -> DataFrame:
        return self.models.read().drop("start_x", "start_y", "batch")

    def _apply_new(self, new_df: DataFrame, days: list[str], batch_id: int) -> None:
        saved_df = self.models.read().withColumn("day", col("day").cast("string"))
        batch_by_day = dict(saved_df.select("day", "batch").distinct().collect())
        completed_days = {
            day for day, batch in batch_by_day.items() if batch >= batch_id
        }
        replay_days = {day for day in batch_by_day if day > days[0]} - completed_days
        resume_day = max(batch_by_day.keys() - replay_days, default=None)
        state = {
            i: _CentroidState(0, x, y, 0.0, x, y) for i, (x, y) in self.model.items()
        }
        for _, cluster_id, *values, _ in saved_df.filter(
            col("day") == resume_day
        ).collect():
            state[cluster_id] = _CentroidState(*values)
        for day in sorted(replay_days.union(days) - completed_days):
            readings_df = new_df.filter(col("day") == day).select(*self.logged)
            if day in replay_days:
                history_df = self._earlier(new_df, [day], batch_id).select(*self.logged)
                readings_df = readings_df.unionByName(
                    history_df.dropDuplicates(["reading_id"])
                )
            if day != resume_day:
                state = {
                    i: centroid.next_morning(self.decay)
                    for i, centroid in state.items()
                }
            day_start_model = Model(
                (i, (c.start_x, c.start_y)) for i, c in state.items()
            )
            for i, cluster in lloyd_step(
                readings_df, day_start_model, 0.0
            ).clusters.items():
                state[i] = state[i].absorb(cluster)
            rows = [
                (datetime.date.fromisoformat(day), i, *c, batch_id)
                for i, c in state.items()
            ]
            self.models.upsert(
                create_local_dataframe(self.spark, rows, self.models.schema).coalesce(1)
            )
