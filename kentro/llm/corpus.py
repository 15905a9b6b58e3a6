"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, lit, max_by, to_json, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kentro.frames import evaluate_once, quote_identifier
from kentro.llm.texts import CHUNK_BYTES, text_chunks
from kentro.sources.scratch import ScratchFolder, materialize, new_path

MAX_TASKS = 2**17
MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 24

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Default Spark settings for the corpus operators. Values already set on the session take precedence.
SETTINGS = {_SHUFFLE_CLEANUP_CONF: "true", _ARROW_BATCH_BYTES_CONF: "4000k"}


def column(name: str) -> Column:
    """Return the column with this exact name, even if the name contains dots."""
    return F.col(quote_identifier(name))


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Write a result to the shared folder. The files are retained to back the returned DataFrame."""
    return materialize(df, new_path(df.sparkSession, purpose))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB for the rest of the session, unless a limit is already set.

    With Spark's default of 64 MB, every running task holds several times that amount off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SETTINGS[_ARROW_BATCH_BYTES_CONF])


@contextmanager
def working_space(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Provide a scratch folder for a multi-step job that materializes each step.

    Within this context, Spark deletes shuffle files as soon as each step finishes, unless configured
    otherwise. Without this, they accumulate on executor disks until a later garbage collection.
    """
    limit_arrow_batch_size(spark)
    if is_unset := spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, SETTINGS[_SHUFFLE_CLEANUP_CONF])
    try:
        with ScratchFolder(spark) as scratch:
            yield scratch
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def broadcast_if_small(
    materialized_df: DataFrame, row_bytes: Column | int = 8
) -> DataFrame:
    """Broadcast a materialized table if its measured size is small, to avoid shuffling the texts.

    A larger table falls back to a shuffle join, with the same result.
    """
    size = (
        materialized_df.agg(F.sum(lit(row_bytes) + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return (
        broadcast(materialized_df) if size <= MAX_BROADCAST_BYTES else materialized_df
    )


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Anti-join `df` on `key` against the `doc_id` column of the materialized `excluded_df`."""
    excluded_id_col = temp_column_name()
    ids_df = broadcast_if_small(
        excluded_df.select(F.col("doc_id").alias(excluded_id_col))
    )
    return df.join(ids_df, column(key) == F.col(excluded_id_col), "left_anti")


def group_round_robin(df: DataFrame, n_groups: int, group_col: str) -> GroupedData:
    """Group rows by `group_col`, which numbers evenly sized groups of about one task's work each.

    Groups are assigned to partitions round-robin. Hash partitioning would leave a third of the
    partitions empty and put several groups in others.
    """
    return df.repartitionById(min(n_groups, MAX_TASKS), group_col).groupBy(group_col)


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select the caller's id and text columns as `doc_id` and `text`."""
    return docs.select(
        column(key).cast("long").alias("doc_id"),
        column(text).cast("string").alias("text"),
    )


def add_columns(
    docs: DataFrame,
    compute: Callable[..., pa.StructArray],
    schema: str,
    text: Column,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `compute` receives Arrow arrays of `text` and `extra_cols`, one chunk of whole texts at a time.
    The remaining columns never leave the JVM.
    """
    limit_arrow_batch_size(docs.sparkSession)
    struct = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct)

    @arrow_udf(struct)
    def compute_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            inputs = batch.flatten()
            for chunk in text_chunks(inputs[0], chunk_bytes):
                yield compute(*(values[chunk] for values in inputs)).cast(arrow_type)

    inputs = (
        col.alias(f"_{i}") for i, col in enumerate([text.cast("string"), *extra_cols])
    )
    result_col = temp_column_name()
    df = docs.withColumn(result_col, evaluate_once(compute_chunks(F.struct(*inputs))))
    return df.withColumns(
        {name: F.col(result_col)[name] for name in struct.names}
    ).drop(result_col)


def deduplicate_by_id(df: DataFrame, key: str, content: str) -> DataFrame:
    """Keep the row with the maximum `content` for each id. All rows with a null id are kept.

    In the common case where ids are already unique, only the id column is read and shuffled.
    """
    non_null_df = df.where(column(key).isNotNull())
    if (
        non_null_df.groupBy(column(key).alias("id"))
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        return df
    row_struct = F.struct(*map(column, df.columns))
    max_row = max_by(row_struct, F.struct(column(content), to_json(row_struct))).alias(
        "row"
    )
    deduped_df = (
        non_null_df.groupBy(column(key).alias("id")).agg(max_row).select("row.*")
    )
    return materialize_result(
        deduped_df.union(df.where(column(key).isNull())), "unique-ids"
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, key: str, text: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents by id hash, as `doc_id`, `label` and `text`.

    Null ids and null labels are dropped. Duplicate ids resolve to their maximum label and maximum
    text. The sampled labels are broadcast, so `max_rows` bounds the broadcast size.
    """
    valid_df = labels.select(
        column(key).cast("long").alias("doc_id"),
        column(label).cast("int").alias("label"),
    ).dropna()
    sampled_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    examples_df = select_id_and_text(docs, key, text).join(
        broadcast(sampled_df), "doc_id"
    )
    return examples_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
