"""DuckDB SQL queries that reproduce the results of the `upkeep` jobs."""

from kentro.plans.shared_sql import IN_RANGE, LIVE_POINTS, model, nearest, utc_day

MERGE_POINT_CHANGES = f"""
WITH deciding AS (
    SELECT * FROM point_changes
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
    SELECT point_id, x, y, changed_at FROM deciding WHERE NOT deleted
    UNION ALL
    SELECT point_id, x, y, NULL FROM points ANTI JOIN deciding USING (point_id)
)
SELECT point_id, x, y, cluster_id, changed_at FROM {nearest("merged", model("live"))}"""

REFRESH_CLUSTER_TOTALS = f"""
WITH days AS (SELECT DISTINCT {utc_day("changed_at")} AS day FROM point_changes),
deciding AS (
    SELECT * FROM days, point_changes WHERE {utc_day("changed_at")} <= day
    QUALIFY 1 = row_number()
        OVER (PARTITION BY day, point_id ORDER BY changed_at DESC, change_id DESC)
),
states AS (
    SELECT day, x, y FROM deciding WHERE NOT deleted
    UNION ALL
    SELECT day, x, y FROM (FROM days, points) ANTI JOIN deciding USING (day, point_id)
)
SELECT day, cluster_id, count(p.x) AS n_points, avg(p.x) AS mean_x, avg(p.y) AS mean_y
FROM (FROM days, {model("live")})
LEFT JOIN {nearest(f"(FROM states WHERE {IN_RANGE})", model("live"))} p USING (day, cluster_id)
GROUP BY ALL"""

_OLD_LABELS = f"(SELECT x, y, cluster_id AS old_id FROM {LIVE_POINTS})"
RELABEL_ON_MODEL_SWAP = f"""
SELECT *, n_points / sum(n_points) OVER (PARTITION BY old_id) AS share,
    row_number() OVER (PARTITION BY old_id ORDER BY n_points DESC, new_id) = 1 AS is_successor
FROM (
    SELECT old_id, cluster_id AS new_id, count(*) AS n_points
    FROM {nearest(_OLD_LABELS, model("next"))} GROUP BY ALL
)"""
