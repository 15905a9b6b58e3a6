"""DuckDB reference queries for the exact jobs in `fitting`."""

from kentro.plans.shared_sql import POINTS, lloyd, model, nearest, as_single_fit, start

_MAIN_START = as_single_fit(start("main"))

FIT_LLOYD = f"""
WITH RECURSIVE {lloyd(as_single_fit(POINTS), _MAIN_START)}
SELECT cluster_id, x, y, n_points, n_iter FROM fitted"""

CENTROID_HISTORY = f"""
WITH RECURSIVE {lloyd(as_single_fit(POINTS), _MAIN_START)}
SELECT step, cluster_id, x, y, n_points, if(s.shift < 1e-9, 0, s.shift) AS shift,
    s.shift > 0.01 AS moved
FROM steps s"""

LABEL_POINTS = f"""
WITH RECURSIVE {lloyd(as_single_fit(POINTS), as_single_fit(start("ladder")), tol=1.0)}
SELECT * EXCLUDE (distance) FROM {nearest("points", "fitted")}"""

_WEIGHTED_POINTS = as_single_fit(f"{POINTS} WHERE weight > 0 AND weight < 1e100")
WEIGHTED_KMEANS = f"""
WITH RECURSIVE {lloyd(_WEIGHTED_POINTS, _MAIN_START, weight="p.weight")}
SELECT cluster_id, x, y, n_points, total_weight, n_iter FROM fitted"""

_CELLS = f"""(
    SELECT 0 AS fit, avg(x) AS x, avg(y) AS y, count(*) AS size
    FROM {POINTS} p GROUP BY floor(p.x / 2), floor(p.y / 2)
)"""
GRID_KMEANS = f"""
WITH RECURSIVE {lloyd(_CELLS, _MAIN_START, weight="p.size")}
SELECT cluster_id, x, y, fitted.n_points AS n_cells, total_weight::BIGINT AS n_points, n_iter
FROM fitted"""

FIT_LARGE_MODEL = f"""
WITH RECURSIVE {lloyd(as_single_fit(POINTS), as_single_fit(model("fine")), max_iter=5)}
SELECT cluster_id, x, y, n_points, n_iter, max(shift) OVER () <= 0.01 AS converged FROM fitted"""

_SET_POINTS = f"(SELECT set_id AS fit, * FROM {POINTS})"
PER_SET_KMEANS = f"""
WITH RECURSIVE {lloyd(_SET_POINTS, "(SELECT set_id AS fit, * FROM set_centroids)")}
SELECT fit AS set_id, cluster_id, x, y, n_points, n_iter FROM fitted"""
