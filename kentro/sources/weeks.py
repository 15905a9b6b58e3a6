"""Weekly partitioning of readings, and storage for the model versions that weekly jobs publish."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, date_from_unix_date, trunc

from kentro.functions.days import utc_day_number
from kentro.model import Model
from kentro.sources.folders import Folder
from kentro.sources.scratch import ScratchFolder
from kentro.sources.text import load_model, write_centroids

_WEEK_PARTITION_PREFIX = "week="


def partition_by_week(
    readings_df: DataFrame,
    timestamp_col: str,
    scratch: ScratchFolder,
    skip: Collection[date] = (),
) -> dict[date, DataFrame]:
    """Return an `x, y` DataFrame for each non-empty week, in chronological order.

    Weeks are derived from `timestamp_col` and start on Monday, UTC. The readings are written once,
    partitioned by week, so processing a week scans only its partition.
    """
    week_col = trunc(date_from_unix_date(utc_day_number(timestamp_col)), "week").alias(
        "week"
    )
    weekly_df = readings_df.select("x", "y", week_col).filter(
        ~col("week").isin(list(skip))
    )
    path = scratch.new_path()
    observation = Observation()
    observed_df = weekly_df.observe(observation, collect_set("week").alias("weeks"))
    observed_df.write.partitionBy("week").parquet(path)
    reader = readings_df.sparkSession.read.schema("x double, y double")
    return {
        week: reader.parquet(f"{path}/{_WEEK_PARTITION_PREFIX}{week}")
        for week in sorted(observation.get["weeks"])
    }


class WeeklyModelStore:
    """Stores models at `<path>/week=<date>`. Published models are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)

    def folder(self, week: date) -> Folder:
        return self._root / f"{_WEEK_PARTITION_PREFIX}{week}"

    def weeks(self) -> list[date]:
        """Return the published weeks in chronological order."""
        partitions = (
            name
            for name in self._root.children()
            if name.startswith(_WEEK_PARTITION_PREFIX)
        )
        all_weeks = (
            date.fromisoformat(name.removeprefix(_WEEK_PARTITION_PREFIX))
            for name in partitions
        )
        return [week for week in all_weeks if self.folder(week).is_finished()]

    def publish(
        self, week: date, model: Model, metadata_files: Mapping[str, str] | None = None
    ) -> Model:
        """Save `model` unless `week` is already published, and return the published model."""
        target = self.folder(week)
        if target.is_finished():
            return load_model(target.spark, target.path, strict=True)
        if target.exists():
            target.move_to(self._root / "abandoned" / uuid.uuid4().hex)
        write_centroids(target.spark, model, target.path, metadata_files)
        return model
