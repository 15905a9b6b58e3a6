"""General-purpose DataFrame helpers, independent of the clustering logic."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MIN_BYTES_PER_CORE = 256 * 2**10
_SUFFICIENT_BYTES_PER_CORE = 3 * 2**20


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from in-memory rows. Going through Arrow gives Spark its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` and unpersist it on exit. An already cached DataFrame is left as is."""
    level = frame.storageLevel
    if level.useMemory or level.useDisk:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def repartition_if_small(frame: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores; a large one keeps its partitioning.

    A few files, each a single Parquet row group, would keep most cores idle in every iteration.
    """
    size_bytes = int(
        str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(cores, size_bytes // _MIN_BYTES_PER_CORE)
    return (
        frame.repartition(n_partitions)
        if n_partitions > 1 and size_bytes < cores * _SUFFICIENT_BYTES_PER_CORE
        else frame
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that selecting it evaluates it only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter on that column.
    Spark cannot do that through a generator, even one that yields a single row.
    """
    return explode(array(expr))


def evaluate_once_sql(expr: str) -> str:
    """Return the SQL equivalent of `evaluate_once`."""
    return f"explode(array({expr}))"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def field_sql(frame: DataFrame, name: str) -> str:
    """Return a column's quoted name and type for use in a DDL schema string."""
    return f"{quote_identifier(name)} {frame.schema[name].dataType.simpleString()}"


def columns_except(frame: DataFrame, *names: str) -> list[str]:
    """Return the quoted names of all columns except `names`."""
    return [quote_identifier(column) for column in frame.columns if column not in names]
