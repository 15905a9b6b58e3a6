"""Base classes for streaming jobs that consume a feed of readings.

A feed has `reading_id, source_id, event_time, received_at, x, y`. Readings may be redelivered as
exact duplicates and may arrive arbitrarily late. A watermark would drop late data, and without one
the state store grows unbounded. Each job therefore persists its state in tables under its own
folder and tags every write with the batch id, making batch replays after a restart idempotent.
"""

from __future__ import annotations

import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, date_from_unix_date, isnotnull
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kentro.frames import create_local_dataframe
from kentro.functions.days import utc_day_number
from kentro.functions.geometry import in_range
from kentro.model import Model
from kentro.sources.folders import Folder
from kentro.sources.keyed_table import KeyedTable

# PySpark initializes `foreachBatch` lazily without a lock, so jobs started concurrently would race.
_CALLBACK_SETUP_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and output in `path` and resumes on restart."""

    def __init__(self, spark: SparkSession, path: str, model: Model):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.model = model

    def start(self, stream_df: DataFrame, **trigger) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to `DataStreamWriter.trigger`."""
        checkpoint = self.folder / "checkpoint"
        writer = self._writer(stream_df).option("checkpointLocation", checkpoint.path)
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the current result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""


class FeedJob(StreamJob):
    """A job that merges each micro-batch of valid readings into persisted tables."""

    required: tuple[str, ...] = ()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one batch, skipping readings that are out of range or lack a `required` value."""
        valid_df = batch_df.filter(in_range())
        for column in self.required:
            valid_df = valid_df.filter(isnotnull(column))
        self._apply(valid_df, batch_id)

    @abstractmethod
    def _apply(self, readings_df: DataFrame, batch_id: int) -> None:
        """Update the persisted tables."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        with _CALLBACK_SETUP_LOCK:
            return stream_df.writeStream.foreachBatch(self.process)

    def _table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, (self.folder / name).path, schema, keys)


class ExactlyOnceJob(FeedJob):
    """A feed job that deduplicates against a log of the `logged` columns of all earlier readings.

    The log is partitioned by the UTC day of the `clock` column. Duplicates share a partition, so
    each batch is checked only against the days it contains rather than the full history. Only the
    list of those days, which is bounded by the date range, is collected to the driver.
    """

    clock = "received_at"
    logged: tuple[str, ...]

    @abstractmethod
    def _apply_new(self, new_df: DataFrame, days: list[str], batch_id: int) -> None:
        """Update the persisted tables with new readings; `days` lists their sorted `day` values."""

    def _apply(self, readings_df: DataFrame, batch_id: int) -> None:
        day_col = date_from_unix_date(utc_day_number(self.clock)).cast("string")
        deduped_df = readings_df.select(*self.logged, day_col.alias("day")).distinct()
        if self._log.exists():
            batch_days = [
                row[0] for row in readings_df.select(day_col).distinct().collect()
            ]
            history_df = self._earlier(deduped_df, batch_days, batch_id)
            duplicates_df = history_df.join(deduped_df, "reading_id", "left_semi")
            deduped_df = deduped_df.join(duplicates_df, "reading_id", "left_anti")
        attempt_id = uuid.uuid4().hex
        observation = Observation()
        metadata_exprs = (f"{batch_id}L AS batch", f"'{attempt_id}' AS attempt")
        entries_df = deduped_df.hint("rebalance", "day").selectExpr(
            "*", *metadata_exprs
        )
        entries_df = entries_df.observe(observation, collect_set("day").alias("days"))
        entries_df.write.partitionBy("day", "attempt").mode("append").parquet(
            self._log.path
        )
        if days := sorted(observation.get["days"]):
            new_df = self._read_log(
                deduped_df, [f"day={day}/attempt={attempt_id}" for day in days]
            )
            self._apply_new(new_df.drop("batch"), days, batch_id)

    def _earlier(
        self, template_df: DataFrame, days: Iterable[str], batch_id: int
    ) -> DataFrame:
        """Read earlier batches' log entries for `days`. Replayed batches appear once per attempt."""
        partitions = [f"day={day}" for day in set(days) & set(self._logged_days())]
        return (
            self._read_log(template_df, partitions)
            .filter(col("batch") < batch_id)
            .drop("batch")
        )

    def _read_log(self, template_df: DataFrame, partitions: list[str]) -> DataFrame:
        fields = template_df.select(*self.logged, "day").dtypes + [("batch", "bigint")]
        schema = ", ".join(f"{name} {dtype}" for name, dtype in fields)
        if not partitions:
            return create_local_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, attempt string")
        paths = [(self._log / partition).path for partition in partitions]
        return reader.option("basePath", self._log.path).parquet(*paths).drop("attempt")

    def _logged_days(self) -> list[str]:
        names = self._log.children()
        return [name.removeprefix("day=") for name in names if name.startswith("day=")]

    @property
    def _log(self) -> Folder:
        return self.folder / "readings"
