"""Shuffle records that are much smaller than a Spark row by packing many into each row.

A corpus has one shingle per word, so one row per shingle would take several times the size of the
text. Instead, each task partitions its records into buckets and emits one row of arrays per bucket.
A very large corpus has so many buckets that these rows would be nearly empty, so it is shuffled in
two stages: first by lane (a range of adjacent buckets), then by bucket within each lane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from kentro.llm.arrays import bounds_of, find_equal_runs, stable_argsort
from kentro.llm.corpus import MAX_TASKS, group_round_robin
from kentro.llm.texts import TextBuffer, to_binary

# Bytes of text to partition at a time, and the maximum number of lanes to partition into.
SHUFFLE_CHUNK_BYTES = 4 * 2**20
MAX_LANES = 4096

# For small inputs, shrink buckets by up to this factor to keep all cores busy.
_MIN_BUCKET_SHARE = 32


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Return a bucket count that splits `total` into at most about `per_bucket` per bucket."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, _MIN_BUCKET_SHARE * total // per_bucket
    )
    return max(1, parallelism, -(-total // per_bucket))


class PackedShuffle:
    """A shuffle of packed records. Field types are NumPy types, or `bytes` for text to compress."""

    def __init__(self, n_buckets: int, **fields: type):
        self._n_buckets, self._fields = n_buckets, fields
        self._lane_width = -(-n_buckets // MAX_LANES)
        self._ragged = [name for name, dtype in fields.items() if dtype is bytes]
        # The second stage needs each record's bucket offset within its lane and its text lengths.
        metadata_fields = {
            "_place": np.uint32,
            **{f"_{name}": np.int32 for name in self._ragged},
        }
        self._sent = fields | metadata_fields if self._lane_width > 1 else fields
        self.schema = _packed_schema(self._sent)

    def deal(
        self, routing_hashes: np.ndarray, **records: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Pack records into rows of `schema`. Equal `routing_hashes` map to the same bucket."""
        buckets = routing_hashes % self._n_buckets
        if self._lane_width > 1:
            buckets, records["_place"] = np.divmod(buckets, self._lane_width)
            records |= {
                f"_{name}": TextBuffer.of(records[name]).lengths
                for name in self._ragged
            }
        return _pack(buckets, records, self._sent)

    def reduce(
        self, packed_df: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Call `func` on each bucket with one array per field. `bytes` values are concatenated."""
        if self._lane_width > 1:
            lanes_df = self._to_lanes(packed_df)
            packed_df = lanes_df.mapInArrow(
                lambda batches: self._deal_again(batches), _packed_schema(self._fields)
            )
        buckets = group_round_robin(packed_df, self._n_buckets, "bucket")
        return buckets.applyInArrow(
            lambda rows: func(**_unpack(rows, self._fields)), schema
        )

    def _to_lanes(self, packed_df: DataFrame) -> DataFrame:
        """Spread each lane over a few tasks, salting by source partition id.

        A retried task may receive its rows in a different order and pack them differently. Salting
        by content would then duplicate some records and lose others.
        """
        n_tasks = min(self._n_buckets, MAX_TASKS)
        salted_df = packed_df.withColumn(
            "share", spark_partition_id() % -(-n_tasks // MAX_LANES)
        )
        return salted_df.repartition(n_tasks, "bucket", "share").drop("share")

    def _deal_again(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _unpack(batch, self._sent)
            for name in self._ragged:
                records[name] = to_binary(records[name], bounds_of(records[f"_{name}"]))
            sizes = TextBuffer.of(batch["_place"]).lengths // records["_place"].itemsize
            lanes = np.repeat(batch["bucket"].to_numpy(), sizes)
            yield _pack(
                lanes * self._lane_width + records["_place"], records, self._fields
            )


def _packed_schema(fields: dict[str, type]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in fields)])


def _pack(
    buckets: np.ndarray, records: dict, fields: dict[str, type]
) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket."""
    order = stable_argsort(buckets)
    starts, _ = find_equal_runs(buckets[order])
    bounds = np.append(starts, len(order))
    columns = {"bucket": buckets[order[starts]].astype(np.int32)}
    for name, dtype in fields.items():
        if dtype is bytes:
            texts, compressor = TextBuffer.of(
                records[name].take(order)
            ), zstandard.ZstdCompressor(1)
            chunks = np.split(texts.data, texts.bounds[bounds])[1:-1]
            packed = pa.array(
                [compressor.compress(chunk) for chunk in chunks], pa.binary()
            )
        else:
            values = records[name][order].astype(dtype, copy=False)
            packed = to_binary(values.view(np.uint8), bounds * values.itemsize)
        columns[name] = packed.cast(pa.binary())
    return pa.record_batch(columns)


def _unpack(
    rows: pa.Table | pa.RecordBatch, fields: dict[str, type]
) -> dict[str, np.ndarray]:
    def decompress_frames(frames: pa.Array) -> np.ndarray:
        chunks = map(zstandard.ZstdDecompressor().decompress, frames.to_pylist())
        return np.frombuffer(b"".join(chunks), np.uint8)

    return {
        name: (
            decompress_frames(rows[name])
            if dtype is bytes
            else TextBuffer.of(rows[name]).values(dtype)
        )
        for name, dtype in fields.items()
    }
