"""DuckDB reference queries for the exact jobs in `choosing`."""

from kentro.plans.shared_sql import EUCLIDEAN, POINTS, lloyd, start


def _fit_costs_cte(starts: str) -> str:
    """Build the `costed` CTE, with `n_clusters`, `n_iter` and `cost` for each `fit` in `starts`."""
    points = f"(SELECT * FROM {POINTS}, (SELECT DISTINCT fit FROM starts))"
    return f"""
    WITH RECURSIVE starts AS ({starts}), {lloyd(points, "starts")},
    costed AS (
        SELECT fit, n_clusters, n_iter, sum(d * d) AS cost
        FROM (
            SELECT fit, member, n_iter, count(*)::INT AS n_clusters, min({EUCLIDEAN}) AS d
            FROM members p JOIN fitted c USING (fit) GROUP BY ALL
        )
        GROUP BY ALL
    )"""


MULTI_START_FIT = f"""
{_fit_costs_cte("SELECT start_name AS fit, * FROM start_centroids")}
SELECT fit AS start_name, k, n_clusters, n_iter, cost,
    fit = min(fit) FILTER (cheapest) OVER (PARTITION BY k) AS best
FROM (
    SELECT *, cost <= (1 + 1e-9) * min(cost) OVER (PARTITION BY k) AS cheapest
    FROM costed JOIN (SELECT fit, count(*)::INT AS k FROM starts GROUP BY ALL) USING (fit)
)"""

_SWEEP_STARTS = f"""
SELECT range::INT AS fit, cluster_id, x, y FROM range(2, 17, 2), {start("ladder")}
QUALIFY row_number() OVER (PARTITION BY range ORDER BY cluster_id) <= range"""
ELBOW_SWEEP = f"""
{_fit_costs_cte(_SWEEP_STARTS)},
dips AS (
    SELECT *, at_2 + (at_16 - at_2) / 14 * (fit - 2) - cost AS dip
    FROM costed, (SELECT arg_min(cost, fit) AS at_2, arg_max(cost, fit) AS at_16 FROM costed)
)
SELECT fit AS k, n_clusters, n_iter, cost,
    fit = (
        SELECT fit FROM dips WHERE fit BETWEEN 4 AND 14 ORDER BY dip DESC, fit LIMIT 1
    ) AS is_elbow
FROM costed"""
