"""DuckDB reference query for the only non-random job in `drawing`."""

from kentro.plans.shared_sql import EUCLIDEAN, POINTS

INIT_FARTHEST_FIRST = f"""
WITH RECURSIVE chosen(size, cluster_id, point_id, x, y, gap) AS (
    (
        SELECT 1, 0, point_id, p.x, p.y, NULL::DOUBLE
        FROM {POINTS} p, (SELECT avg(x) AS x, avg(y) AS y FROM {POINTS}) c
        ORDER BY {EUCLIDEAN}, point_id LIMIT 1
    )
    UNION ALL (
        WITH farthest AS (
            SELECT size, p.point_id, p.x, p.y, min({EUCLIDEAN}) AS reach
            FROM {POINTS} p, chosen c WHERE size < 16
            GROUP BY ALL HAVING reach > 0 ORDER BY reach DESC, p.point_id LIMIT 1
        )
        SELECT size + 1, size, point_id, x, y, reach FROM farthest
        UNION ALL
        SELECT size + 1, c.cluster_id, c.point_id, c.x, c.y, c.gap
        FROM chosen c JOIN farthest USING (size)
    )
)
SELECT * EXCLUDE (size) FROM chosen QUALIFY size = max(size) OVER ()"""
