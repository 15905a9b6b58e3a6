"""DuckDB SQL queries that reproduce the results of the `variants` jobs, where SQL allows."""

from kentro.plans.shared_sql import (
    CITY_BLOCK,
    EUCLIDEAN,
    POINTS,
    lloyd,
    model,
    nearest,
    start,
)


def _variant_cte(
    centroids: str, update_sql: str, max_iter: int, measure: str = EUCLIDEAN
) -> str:
    """Build the `fitted` CTE. `update_sql` computes the next iteration's centroids from the
    current centroids (`moving`) and the point assignments (`won`)."""
    return f"""
    WITH RECURSIVE steps(n_iter, cluster_id, x, y, n_points, extra, shift) AS (
        SELECT 0, cluster_id, x, y, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE FROM {centroids}
        UNION ALL (
            WITH moving AS (
                SELECT * FROM steps WHERE n_iter < {max_iter}
                QUALIFY n_iter = 0 OR max(shift) OVER () > 0.01
            ),
            won AS (
                SELECT point_id, p.x, p.y, min({measure}) AS distance,
                    min({{'d': {measure}, 'id': c.cluster_id}}).id AS cluster_id
                FROM {POINTS} p, moving c GROUP BY ALL
            )
            SELECT c.n_iter + 1, cluster_id, p.x, p.y, p.n_points, p.extra, {measure}
            FROM ({update_sql}) p JOIN moving c USING (cluster_id)
        )
    ),
    fitted AS (SELECT * FROM steps WHERE n_iter > 0 QUALIFY n_iter = max(n_iter) OVER ())"""


_RESEED_UPDATE = """
SELECT cluster_id, avg(x) AS x, avg(y) AS y, count(*) AS n_points, NULL AS extra
FROM won GROUP BY cluster_id
UNION ALL
SELECT cluster_id, coalesce(far.x, own.x), coalesce(far.y, own.y), 0, NULL
FROM (
    SELECT *, row_number() OVER (ORDER BY cluster_id) AS place
    FROM moving ANTI JOIN won USING (cluster_id)
) own
LEFT JOIN (SELECT x, y, row_number() OVER (ORDER BY distance DESC, point_id) AS place FROM won) far
USING (place)"""
KMEANS_REFILL_EMPTY = f"""
{_variant_cte(start("main"), _RESEED_UPDATE, max_iter=30)}
SELECT cluster_id, x, y, n_points, n_iter FROM fitted"""

_TRIMMED_UPDATE = """
SELECT cluster_id, avg(x) AS x, avg(y) AS y, count(*) AS n_points, extra
FROM won, (SELECT list_sort(list(distance))[(99 * count(*) + 99) // 100] AS extra FROM won)
WHERE distance <= extra GROUP BY ALL"""
TRIMMED_KMEANS = f"""
{_variant_cte(start("main"), _TRIMMED_UPDATE, max_iter=30)}
SELECT cluster_id, x, y, n_points, extra AS cutoff, n_iter FROM fitted"""

_MEDIAN_UPDATE = """
SELECT cluster_id, list_sort(list(x))[(count(*) + 1) // 2] AS x,
    list_sort(list(y))[(count(*) + 1) // 2] AS y, count(*) AS n_points, NULL AS extra
FROM won GROUP BY cluster_id"""
KMEDIANS = f"""
{_variant_cte(start("main"), _MEDIAN_UPDATE, max_iter=20, measure=CITY_BLOCK)}
SELECT cluster_id, x, y, n_points, n_iter FROM fitted"""

_FUZZY_UPDATE = f"""
SELECT cluster_id, sum(u * u * x) / sum(u * u) AS x, sum(u * u * y) / sum(u * u) AS y,
    count(*) AS n_points, sum(u) AS extra
FROM (
    SELECT *, closeness / sum(closeness) OVER (PARTITION BY point_id) AS u
    FROM (
        SELECT point_id, p.x, p.y, cluster_id, {EUCLIDEAN} AS d,
            if(min(d) OVER (PARTITION BY point_id) = 0, (d = 0)::DOUBLE, 1 / (d * d)) AS closeness
        FROM {POINTS} p, moving c
    )
)
GROUP BY cluster_id HAVING sum(u * u) > 0"""
_FUZZY_UPDATE_WITH_FALLBACK = f"""
SELECT cluster_id, coalesce(pulled.x, own.x) AS x, coalesce(pulled.y, own.y) AS y, pulled.n_points,
    coalesce(pulled.extra, 0) AS extra
FROM moving own LEFT JOIN ({_FUZZY_UPDATE}) pulled USING (cluster_id)"""
FUZZY_CMEANS = f"""
{_variant_cte(model("next"), _FUZZY_UPDATE_WITH_FALLBACK, max_iter=10)}
SELECT cluster_id, x, y, extra AS mass, n_iter FROM fitted"""

_CORNERS = """(
    SELECT fit, cluster_id, avg(x) + dx * stddev_pop(x) AS x, avg(y) + dy * stddev_pop(y) AS y
    FROM coarse, (VALUES (0, -1, -1), (1, -1, 1), (2, 1, -1), (3, 1, 1)) corner(cluster_id, dx, dy)
    GROUP BY fit, cluster_id, dx, dy
)"""
SUBCLUSTER_KMEANS = f"""
WITH RECURSIVE coarse AS (
    SELECT cluster_id AS fit, point_id, x, y FROM {nearest(POINTS, model("coarse"))}
),
{lloyd("coarse", _CORNERS, max_iter=10)}
SELECT point_id, fit AS cluster_id, n.cluster_id AS sub_id
FROM {nearest("coarse", "fitted", on="c.fit = p.fit")} n"""
