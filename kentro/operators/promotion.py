"""Weekly model refitting that promotes a candidate only if it lowers the next week's cost."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kentro.frames import create_local_dataframe
from kentro.model import Model
from kentro.operators.assign import assign_to_each
from kentro.operators.lloyd import fit_lloyd
from kentro.operators.selection import COST_TIE_TOLERANCE
from kentro.sources.scratch import ScratchFolder
from kentro.sources.weeks import WeeklyModelStore, partition_by_week

_REPORT_SCHEMA = (
    "week_start date, n_readings bigint, n_clusters int, n_iter int, current_cost double, "
    "candidate_cost double, promoted boolean"
)


def refit_weekly(
    readings: DataFrame, model: Model, path: str, tol: float, time_column: str
) -> DataFrame:
    """Fit a candidate on each week except the last, and evaluate it on the next non-empty week.

    Weeks are based on `time_column` and start on Monday, UTC. Each candidate is warm-started from
    the current model and replaces it if its cost is lower. Promoted models are published to
    `<path>/week=<date>`. Published versions are never overwritten: a rerun uses the existing
    version in place of that week's candidate.

    Readings must be in range. They are written once, partitioned by week, so each fit reads only
    its own partition.
    """
    spark, rows = readings.sparkSession, []
    if not model:
        return create_local_dataframe(spark, rows, _REPORT_SCHEMA)
    with ScratchFolder(spark) as scratch:
        weeks = partition_by_week(readings, time_column, scratch)
        for (week, train_df), (_, validation_df) in itertools.pairwise(weeks.items()):
            fit = fit_lloyd(train_df, model, tol)
            current_cost, candidate_cost = _compute_costs(
                validation_df, model, fit.model
            )
            if promoted := candidate_cost < current_cost * (1 - COST_TIE_TOLERANCE):
                model = WeeklyModelStore(spark, path).publish(week, fit.model)
            n_readings = sum(
                cluster.n_points for cluster in fit.steps[0].clusters.values()
            )
            outcome = current_cost, candidate_cost, promoted
            rows.append((week, n_readings, len(fit.model), fit.n_iter, *outcome))
    return create_local_dataframe(spark, rows, _REPORT_SCHEMA)


def _compute_costs(points: DataFrame, *models: Model) -> list[float]:
    assigned = assign_to_each(points, dict(enumerate(models)))
    costs = assigned.groupBy("model_no").agg(expr("sum(distance * distance)")).collect()
    return [cost for _, cost in sorted(costs)]
