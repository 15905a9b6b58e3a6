"""Incremental maintenance of stored labels and totals as points change and models are replaced.

`changes` is a change log of `change_id, point_id, changed_at, deleted, x, y`. The latest change per
point wins, ordered by timestamp and then id. Rows may be duplicated or arrive out of order.
"""

from __future__ import annotations

import bisect
import datetime
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lead, lit, row_number

from kentro.frames import cached, create_local_dataframe
from kentro.functions.days import utc_day_number
from kentro.functions.geometry import in_range, vector_sql
from kentro.model import Model
from kentro.operators.assign import label_points
from kentro.operators.joins import join_local_values
from kentro.sources.keyed_table import KeyedTable, get_latest_per_key

CHANGE_ORDER = ["changed_at", "change_id"]

# Sentinel day numbers that sort before and after every calendar day.
_ALWAYS, _NEVER = -(2**31), 2**31 - 1
_EPOCH = datetime.date(1970, 1, 1)


class LabelledPoints:
    """A stored table of points with their cluster ids.

    Each row records the last change applied to it, and deleted points are kept as tombstones, so
    that a late-arriving change can never overwrite a newer update or delete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            f"{path}/points",
            "point_id bigint, x double, y double, cluster_id int, "
            "changed_at timestamp, change_id bigint, deleted boolean",
            ["point_id"],
        )
        self.moves = KeyedTable(
            spark,
            f"{path}/moves",
            "point_id bigint, old_id int, new_id int, model_digest string",
            ["point_id"],
        )

    def exists(self) -> bool:
        return self.table.version >= 0

    def read(self) -> DataFrame:
        """Return the current points, with `changed_at` null for those that never changed."""
        return self.table.read().filter("NOT deleted").drop("change_id", "deleted")

    def load(self, points: DataFrame, model: Model) -> None:
        """Label an initial snapshot of `point_id, x, y` rows and overwrite the table with it."""
        null_change_cols = (
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        rows = points.selectExpr(
            "point_id", "x", "y", *null_change_cols, "false AS deleted"
        )
        self.table.replace(label_points(rows, model))

    def merge(self, changes: DataFrame, model: Model) -> None:
        """Apply inserts, updates and deletes. Only the affected points are labelled and written."""
        self.table.upsert_newer(label_points(changes, model), CHANGE_ORDER)

    def swap_model(self, model: Model) -> DataFrame:
        """Relabel with `model`, writing only changed labels and recording them in `moves`.

        Returns the transitions between clusters: `old_id, new_id, n_points`, their `share` of the
        old cluster, and `is_successor` for the new cluster with the largest share. `moves` holds
        the latest model's reassignments, so repeating the swap is idempotent and returns the same
        transitions.
        """
        digest = hashlib.sha256(repr(model).encode()).hexdigest()
        current = (
            self.table.read()
            .filter("NOT deleted")
            .withColumnRenamed("cluster_id", "old_id")
        )
        relabelled = label_points(current, model).withColumns(
            {"new_id": col("cluster_id"), "model_digest": lit(digest)}
        )
        is_rerun = not self.moves.read().filter(col("model_digest") == digest).isEmpty()
        with cached(relabelled.filter("old_id != new_id")) as reassigned:
            # Write `moves` first so that a retry still finds them if the job fails between writes.
            (self.moves.upsert if is_rerun else self.moves.replace)(reassigned)
            self.table.upsert(reassigned)
        moves = self.moves.read()
        # Count unchanged points as cluster size minus incoming points to avoid a join on point_id.
        count_deltas = (
            relabelled.selectExpr("new_id AS old_id", "new_id", "1 AS n")
            .union(moves.selectExpr("new_id", "new_id", "-1"))
            .union(moves.selectExpr("old_id", "new_id", "1"))
        )
        cluster_window = Window.partitionBy("old_id")
        rank_window = cluster_window.orderBy(desc("n_points"), "new_id")
        return (
            count_deltas.groupBy("old_id", "new_id")
            .agg(F.sum("n").alias("n_points"))
            .filter("n_points > 0")
            .withColumn(
                "share", col("n_points") / F.sum("n_points").over(cluster_window)
            )
            .withColumn("is_successor", row_number().over(rank_window) == 1)
        )


def open_totals_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that stores `daily_totals`. Upserting a day again replaces its rows."""
    schema = "day date, cluster_id int, n_points bigint, mean_x double, mean_y double"
    return KeyedTable(spark, path, schema, ["day", "cluster_id"])


def daily_totals(
    points: DataFrame,
    changes: DataFrame,
    model: Model,
    days: Sequence[datetime.date] | None = None,
) -> DataFrame:
    """Compute every cluster's size and mean at the end of each UTC day in `days`.

    `days` defaults to all days with changes. Each version of a point has a validity interval, and
    a single scan aggregates the versions by cluster and interval. For intervals with the same start,
    a running sum in descending order of end day gives the totals still active on each day. Nothing
    is subtracted, so a very large coordinate that is later removed leaves no floating-point error.
    Only the list of days, which is bounded by the calendar, is collected to the driver.
    """
    spark = points.sparkSession
    dated_changes = changes.withColumn("since", utc_day_number("changed_at"))
    change_days = [
        row.since for row in dated_changes.select("since").dropna().distinct().collect()
    ]
    report_days = sorted(
        change_days if days is None else {(day - _EPOCH).days for day in days}
    )
    # From here on, days are represented by their index in `report_days`.
    day_indices = {
        day: [bisect.bisect_left(report_days, day)]
        for day in (_ALWAYS, *change_days, _NEVER)
    }
    sum_cols = ("n_points", "x", "y")
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    interval_totals = (
        label_points(
            _build_point_versions(points, dated_changes).filter(in_range()), model
        )
        .withColumn("n_points", lit(1))
        .groupBy("cluster_id", "since", "until")
        .agg(*sum_exprs)
    )
    window = Window.partitionBy("cluster_id", "since").orderBy(desc("until"))
    active = interval_totals.withColumns(
        {name: F.sum(name).over(window) for name in sum_cols}
    ).withColumn("since", coalesce(lead("until").over(window), "since"))
    active = join_local_values(
        join_local_values(active, "since", day_indices, ["first"]),
        "until",
        day_indices,
        ["end"],
    )
    daily = active.filter("first < end").selectExpr(
        "explode(sequence(int(first), int(end) - 1)) AS place", "cluster_id", *sum_cols
    )
    cluster_ids_sql = f"CAST({vector_sql(map(str, model))} AS array<int>)"
    zero_counts = create_local_dataframe(
        spark, enumerate(report_days), "place int, day int"
    ).selectExpr("*", f"explode({cluster_ids_sql}) AS cluster_id", "0L AS n_points")
    return (
        daily.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("place", "cluster_id")
        .agg(F.max("day").alias("day"), *sum_exprs)
        .selectExpr(
            "date_from_unix_date(day) AS day",
            "cluster_id",
            "n_points",
            "try_divide(x, n_points) AS mean_x",
            "try_divide(y, n_points) AS mean_y",
        )
    )


def _build_point_versions(points: DataFrame, dated_changes: DataFrame) -> DataFrame:
    """Return each point's end-of-day coordinates with their validity interval `[since, until)`."""
    latest_per_day = get_latest_per_key(
        dated_changes, ["point_id", "since"], CHANGE_ORDER
    )
    # After deduplication, even a hot key has at most one row per calendar day.
    point_window = Window.partitionBy("point_id").orderBy("since")
    next_change_day = lead("since", default=_NEVER).over(point_window)
    changed_versions = latest_per_day.withColumn("until", next_change_day).filter(
        "NOT deleted"
    )
    first_changes = dated_changes.groupBy("point_id").agg(F.min("since").alias("until"))
    initial_versions = (
        points.join(first_changes, "point_id", "left")
        .fillna({"until": _NEVER})
        .withColumn("since", lit(_ALWAYS))
    )
    columns = ("x", "y", "since", "until")
    return initial_versions.select(*columns).unionByName(
        changed_versions.select(*columns)
    )
