"""Points cached as dense matrices, for iterations whose arithmetic runs in NumPy.

Converting rows to Arrow batches costs several times more than the arithmetic, so it is done once.
Each cached row holds a few thousand points as raw doubles, transferred to Python in a single copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kentro.frames import cached, repartition_if_small
from kentro.functions.geometry import Axes, doubles_sql
from kentro.functions.search import to_matrix


@dataclass(frozen=True)
class Blocks:
    """A distributed matrix with one row per point and `width` columns."""

    frame: DataFrame
    width: int

    def sum(
        self, shape: tuple[int, int], summarize: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum `summarize(block)`, a matrix of `shape`, over all blocks, shuffling only partial sums."""
        width = self.width

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for batch in batches:
                for block in batch.column("block"):
                    total += summarize(
                        np.frombuffer(block.as_buffer()).reshape(width, -1).T
                    )
            nonzero_indices = np.flatnonzero(total)
            yield pa.record_batch(
                {"entry": nonzero_indices, "value": total.flat[nonzero_indices]}
            )

        partial_sums = self.frame.mapInArrow(
            sum_partition, "entry bigint, value double"
        )
        sums = (
            partial_sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
        )
        total = np.zeros(shape)
        total.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
        return total


@contextmanager
def cached_blocks(
    points: DataFrame, axes: Axes, weight: str | None = None
) -> Iterator[Blocks]:
    """Yield the result of `pack_blocks`, cached for repeated scans."""
    blocks = pack_blocks(points, axes, weight)
    with cached(blocks.frame):
        yield blocks


def pack_blocks(points: DataFrame, axes: Axes, weight: str | None = None) -> Blocks:
    """Pack the coordinates into dense blocks, with `weight` as the last column if given."""
    width = len(axes) + bool(weight)
    vector = doubles_sql(axes)
    if weight:
        vector = f"concat({vector}, array(double({weight})))"

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"block": [to_matrix(batch.column(0), width).tobytes(order="F")]}
            )

    vectors = repartition_if_small(points.selectExpr(f"{vector} AS vector"))
    return Blocks(vectors.mapInArrow(pack_partition, "block binary"), width)
