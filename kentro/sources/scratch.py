"""Working space in the folder that the cluster shares, `spark.checkpoint.dir`."""

from __future__ import annotations

import functools
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from kentro.sources.folders import Folder


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{_get_shared_temp_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet and read it back to truncate lineage and survive executor loss."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class ScratchFolder:
    """A temporary folder for intermediate tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, new_path(spark, "scratch"))

    def __enter__(self) -> ScratchFolder:
        self._folder.create()
        return self

    def __exit__(self, *error) -> None:
        file_system, path = self._folder._resolve()
        file_system.delete(path, True)

    def new_path(self) -> str:
        """Return a unique path in this folder."""
        return (self._folder / uuid.uuid4().hex).path

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize `df` in this folder. The result is readable until the `with` block exits."""
        return materialize(df, self.new_path())


def _get_shared_temp_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _create_local_temp_folder()


@functools.cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="kentro-")
