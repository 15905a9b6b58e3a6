"""Merge-on-read upserts for plain Parquet tables, which do not support `MERGE`.

Each write creates a versioned folder containing either a full snapshot or a delta of changed rows.
Reads apply later deltas to the latest snapshot and ignore uncommitted folders. As a result, an
upsert's cost is proportional to its row count, an interrupted write leaves the table readable, and
no data is overwritten. Assumes a single writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from kentro.frames import create_local_dataframe
from kentro.sources.folders import Folder

# Compact the table once reads would have to merge more than this many delta folders.
MAX_CHANGE_FOLDERS = 32

_WHOLE = "whole"
_DELTA = "changes"
_FOLDER_NAME = re.compile(rf"v(\d+)-({_WHOLE}|{_DELTA})-[0-9a-f]+")


class _TableVersion(NamedTuple):
    version: int
    kind: str
    path: str


class KeyedTable:
    """A persisted table with primary key `keys`. Key columns must not be null."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.values = [name for name in self.columns if name not in keys]

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        return max((write.version for write in self._current_writes()), default=-1)

    def read(self) -> DataFrame:
        """Read the current table contents. Later writes do not affect the result."""
        writes = self._current_writes()
        snapshot_paths = [write.path for write in writes if write.kind == _WHOLE]
        delta_paths = [write.path for write in writes if write.kind == _DELTA]
        if not delta_paths:
            return self._read(snapshot_paths, self.schema)
        changes_df = self._read_changes(delta_paths)
        latest_df = changes_df
        if len(delta_paths) > 1:
            latest_df = get_latest_per_key(changes_df, self.keys, ["_version"])
        upserted_df = latest_df.filter("NOT _deleted").select(*self.columns)
        if not snapshot_paths:
            return upserted_df
        unchanged_df = self._read(snapshot_paths, self.schema).join(
            changes_df, self.keys, "left_anti"
        )
        return upserted_df.unionByName(unchanged_df)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in `version`, excluding deletes."""
        paths = [
            write.path
            for write in self._all_writes()
            if write[:2] == (version, _DELTA)
            and Folder(self.spark, write.path).is_finished()
        ]
        return self._read_changes(paths).filter("NOT _deleted").select(*self.columns)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with `df`."""
        self._write(df.select(*self.columns), self.version + 1, _WHOLE)

    def upsert(
        self,
        df: DataFrame,
        delete_where: Column | None = None,
        version: int | None = None,
    ) -> int:
        """Upsert `df` (one row per key), treating rows that match `delete_where` as deletes.

        Versions the table has already reached are skipped, so streaming jobs pass their batch id
        as `version` to make replays idempotent. Returns the version.
        """
        writes = self._current_writes()
        latest_version = max((write.version for write in writes), default=-1)
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            is_deleted = (
                lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            version_col = lit(version).cast("long").alias("_version")
            changes_df = df.select(
                *self.columns, is_deleted.alias("_deleted"), version_col
            )
            self._write(changes_df, version, _DELTA)
            if len(writes) >= MAX_CHANGE_FOLDERS:
                self.compact()
        return version

    def upsert_newer(
        self, df: DataFrame, order_by: Sequence[str], version: int | None = None
    ) -> int:
        """Upsert the latest row per key by `order_by`, if it is newer than any existing row.

        Nulls sort first. The result is independent of input order, batching and duplicates.
        """
        latest_df = get_latest_per_key(df.select(*self.columns), self.keys, order_by)
        if self.version >= 0:
            # The semi-join lets Spark broadcast a small batch and avoid shuffling the stored table.
            matched_df = self.read().join(
                latest_df.select(*self.keys), self.keys, "left_semi"
            )
            existing_df = matched_df.select(
                *self.keys, struct(*order_by).alias("_stored")
            )
            is_newer = isnull("_stored") | (struct(*order_by) > col("_stored"))
            latest_df = latest_df.join(existing_df, self.keys, "left").filter(is_newer)
        return self.upsert(latest_df, version=version)

    def compact(self) -> None:
        """Write a full snapshot so that reads no longer need to merge the existing deltas."""
        if self.version >= 0:
            self._write(self.read(), self.version, _WHOLE)

    def obsolete_folders(self) -> list[str]:
        """List folders that new reads no longer use, for cleanup by a retention job."""
        current_writes = self._current_writes()
        oldest = min(current_writes, default=None)
        return [
            write.path
            for write in self._all_writes()
            if oldest and write[:2] < oldest[:2]
        ]

    def _all_writes(self) -> list[_TableVersion]:
        matches = filter(None, map(_FOLDER_NAME.fullmatch, self.folder.children()))
        return sorted(
            _TableVersion(int(m[1]), m[2], (self.folder / m[0]).path) for m in matches
        )

    def _current_writes(self) -> list[_TableVersion]:
        """Return committed writes, newest first, back to and including the latest snapshot."""
        committed = []
        for write in reversed(self._all_writes()):
            if Folder(self.spark, write.path).is_finished():
                committed.append(write)
                if write.kind == _WHOLE:
                    break
        return committed

    def _read(self, paths: list[str], schema: str) -> DataFrame:
        if not paths:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _read_changes(self, paths: list[str]) -> DataFrame:
        return self._read(paths, f"{self.schema}, _deleted boolean, _version bigint")

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        df.write.parquet(
            (self.folder / f"v{version:010d}-{kind}-{uuid.uuid4().hex[:12]}").path
        )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`. Partial aggregation limits hot-key skew."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*")
