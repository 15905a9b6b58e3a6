"""Exact inner-product search over quantised vectors, using a bit-sliced index.

The index is a table of blocks (`kentro.llm.bit_slices`). If the measured query set is small, it is
broadcast to avoid shuffling the index. Otherwise it is split into block-sized batches, and every
(batch, block) pair runs in a task of bounded size. Tasks emit only the top k per query and block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    forall,
    format_string,
    raise_error,
    row_number,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kentro.llm.arrays import from_lists, span_indices, span_positions
from kentro.llm.bit_slices import BitSlicedBlock
from kentro.llm.corpus import (
    MAX_TASKS,
    column,
    group_round_robin,
    materialize_result,
    deduplicate_by_id,
)
from kentro.llm.packs import bucket_count
from kentro.operators.joins import join_local_values

# Target rows per block or query batch, reduced if the rows would exceed `BLOCK_COMPONENTS`.
BLOCK_ROWS = 2**15
BLOCK_COMPONENTS = 2**22

# Each block holds a single vector class: vectors of similar length and magnitude.
_PADDED_LENGTH_SQL = "shiftleft(1L, int(ceil(log2(greatest(size(vector), 1)))))"
_MAGNITUDE_SQL = (
    "1 + int(log2(greatest(array_max(vector), -array_min(vector), 1D)) / 16)"
)
_N_MAGNITUDES = 128
_VECTOR_CLASS_SQL = f"{_PADDED_LENGTH_SQL} * {_N_MAGNITUDES} + {_MAGNITUDE_SQL}"

# `beyond` flags overflow: 1 for a score above the int64 range and -1 for a score below it.
_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["query_id", "vec_id", "score", "beyond"], pa.int64())
)


def quantise(
    rows: DataFrame,
    scale: float = 64,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return `vec_id` and `vector`, mapping each component x to floor(scale * x) as a double.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors of
    any length and magnitude are accepted, but a product that overflows a double fails the job. Rows
    are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    """

    def scale_and_floor(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2**52, floor(scaled).cast("double")).otherwise(
            scaled
        )

    is_finite = forall(column(vector), lambda x: F.abs(x.cast("double")) < math.inf)
    valid_rows = rows.where(column(key).isNotNull() & is_finite).select(
        column(key).cast("long").alias("vec_id"),
        transform(column(vector), scale_and_floor).alias("vector"),
    )
    return deduplicate_by_id(
        materialize_result(valid_rows, "quantised"), "vec_id", "vector"
    )


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Build and materialize an index of `quantise` output, in blocks of about `block_rows` rows."""
    assigned, n_blocks = _deal(
        vectors, block_rows, partial(bucket_count, vectors.sparkSession)
    )
    blocks = group_round_robin(
        assigned.withColumnRenamed("part", "block"), n_blocks, "block"
    )
    schema = "block int, ids binary, lows binary, slices binary"
    return materialize_result(
        blocks.applyInArrow(_build_index_block, schema), "bit-slices"
    )


def search(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int = BLOCK_ROWS
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for each query's top `k` inner products.

    `queries` must come from `quantise`. The row with the query's own id is excluded, and ties go to
    the smaller id. Shorter vectors are zero-padded. A query with fewer than `k` candidates returns
    all of them, which may be no rows. Scores are exact regardless of the size of their terms.
    Overflow raises an error only if a returned score does not fit in 64 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_queries, n_components = queries.agg(F.count("*"), F.sum(size("vector"))).first()
    if n_queries <= batch_size and (n_components or 0) <= BLOCK_COMPONENTS:
        candidates = _search_in_place(index, queries, k)
    else:
        candidates = _search_by_batch(index, queries, k, batch_size)
    window = Window.partitionBy("query_id").orderBy(
        desc("beyond"), desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", row_number().over(window)).where(
        col("rank") <= k
    )
    overflow_msg = format_string(
        "the score of %d and %d exceeds 64 bits", "query_id", "vec_id"
    )
    score = when(col("beyond") == 0, col("score")).otherwise(raise_error(overflow_msg))
    return ranked.select("query_id", "rank", "vec_id", score.alias("score"))


def _search_in_place(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    query_batch = queries.selectExpr(
        "vec_id", "vector", f"{_VECTOR_CLASS_SQL} AS kind"
    ).toArrow()
    broadcast_queries = index.sparkSession.sparkContext.broadcast(query_batch)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in batches:
            yield from _find_top_k_rows(blocks, broadcast_queries.value, k)

    return index.mapInArrow(search_blocks, from_arrow_schema(_RESULT_SCHEMA))


def _search_by_batch(
    index: DataFrame, queries: DataFrame, k: int, batch_size: int
) -> DataFrame:
    n_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    assigned, n_batches = _deal(
        queries, batch_size, lambda n_rows, limit: -(-n_rows // limit)
    )
    blocks, batches = (
        df.withColumn(name, expr(f"explode(sequence(0, {count - 1}))"))
        .repartition(min(n_blocks * n_batches, MAX_TASKS), "block", "part")
        .groupBy("block", "part")
        for df, name, count in [
            (index, "part", n_batches),
            (assigned, "block", n_blocks),
        ]
    )
    return blocks.cogroup(batches).applyInArrow(
        lambda block, batch: pa.Table.from_batches(
            _find_top_k_rows(block, batch, k), _RESULT_SCHEMA
        ),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _deal(
    vectors: DataFrame, target_rows: int, count_parts: Callable[[int, int], int]
) -> tuple[DataFrame, int]:
    """Add vector class (`kind`) and single-class partition (`part`); also return the part count."""
    df = vectors.selectExpr("vec_id", "vector", f"{_VECTOR_CLASS_SQL} AS kind")
    ranges = {}
    n_parts = 0
    for class_id, n_rows in sorted(df.groupBy("kind").count().collect()):
        max_rows = BLOCK_COMPONENTS // math.prod(divmod(class_id, _N_MAGNITUDES))
        ranges[class_id] = n_parts, min(
            count_parts(n_rows, max(1, min(target_rows, max_rows))), n_rows
        )
        n_parts = sum(ranges[class_id])
    part_sql = "int(first + pmod(xxhash64(vec_id), int(n))) AS part"
    assigned = join_local_values(df, "kind", ranges, ["first", "n"]).selectExpr(
        *df.columns, part_sql
    )
    return assigned, max(n_parts, 1)


def _to_integers(values: np.ndarray) -> np.ndarray:
    """Convert integer-valued doubles to int64, or to Python ints if any value is too large."""
    if abs(values).max() < 2**62:
        return values.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(values)


def _to_integer_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, lengths = from_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[span_indices(lengths), span_positions(0, lengths)] = values.to_numpy()
    return _to_integers(matrix)


def _build_index_block(rows: pa.Table) -> pa.Table:
    block = BitSlicedBlock.of(
        rows["vec_id"].to_numpy(), _to_integer_matrix(rows["vector"])
    )
    arrays = {
        "ids": block.ids,
        "lows": block.lows.astype(float),
        "slices": block.slices,
    }
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"block": rows["block"][:1], **serialized})


def _find_top_k_rows(
    blocks: pa.Table | pa.RecordBatch, query_batch: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    class_ids = query_batch["kind"].to_numpy()
    for group in (
        query_batch.filter(class_ids == class_id) for class_id in np.unique(class_ids)
    ):
        queries = group["vec_id"].to_numpy(), _to_integer_matrix(group["vector"])
        for serialized in zip(
            blocks["ids"], blocks["lows"], blocks["slices"], strict=True
        ):
            query_ids, vec_ids, scores = _load_block(*serialized).top(*queries, k)
            clipped = np.clip(scores, -(2**63), 2**63 - 1)
            columns = query_ids, vec_ids, clipped, np.sign(scores - clipped)
            yield pa.record_batch(
                [values.astype(np.int64) for values in columns], _RESULT_SCHEMA
            )


def _load_block(ids: pa.Scalar, lows: pa.Scalar, slices: pa.Scalar) -> BitSlicedBlock:
    ids = np.frombuffer(ids.as_py(), np.int64)
    lows = _to_integers(np.frombuffer(lows.as_py()))
    shape = len(lows), -1, -(-len(ids) // 64)
    return BitSlicedBlock(
        ids, lows, np.frombuffer(slices.as_py(), np.uint64).reshape(shape)
    )
