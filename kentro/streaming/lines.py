"""Streaming cluster assignment for points parsed from text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from kentro.frames import create_local_dataframe
from kentro.functions.geometry import vector_axes
from kentro.operators.assign import assign_nearest
from kentro.sources.text import GOOD, parse_points
from kentro.streaming.feed import StreamJob

_SCHEMA = "line_id bigint, file_name string, line string, cluster_id int, distance double, status string"


class LineLabeller(StreamJob):
    """Appends a stream of `line_id, file_name, line` to a table that is partitioned by status.

    Labelled and quarantined lines go through one file sink, which commits each batch exactly once.
    """

    def read(self) -> DataFrame:
        """Return the valid lines with their nearest centroid."""
        valid_df = self._output().filter(col("status") == GOOD)
        return valid_df.select("line_id", "line", "cluster_id", "distance")

    def quarantine(self) -> DataFrame:
        """Return the invalid lines with their source file and rejection reason."""
        invalid_df = self._output().filter(col("status") != GOOD)
        return invalid_df.select("line_id", "file_name", "line", "status")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        dim = self.model.dim or 2
        parsed = parse_points(stream, dim)
        assigned = assign_nearest(parsed, self.model, vector_axes("features", dim))
        output_df = assigned.select(
            "line_id", "file_name", "line", "cluster_id", "distance", "status"
        )
        writer = output_df.writeStream.format("parquet").partitionBy("status")
        return writer.option("path", (self.folder / "lines").path)

    def _output(self) -> DataFrame:
        lines_dir = self.folder / "lines"
        if not lines_dir.exists():
            return create_local_dataframe(self.spark, [], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(lines_dir.path)
