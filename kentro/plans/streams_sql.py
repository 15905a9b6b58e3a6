"""DuckDB reference queries for the jobs in `streams`, once all input has been processed."""

from kentro.plans.shared_sql import (
    EUCLIDEAN,
    GOOD_LINES,
    LIVE_READINGS,
    READINGS,
    model,
    nearest,
    utc_day,
)

STREAM_LABEL_LINES = f"""
SELECT line_id, line, cluster_id, distance FROM {nearest(GOOD_LINES, model("live"))}"""

STREAM_CLUSTER_WINDOWS = f"""
SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS window_start, cluster_id,
    count(*) AS n_readings,
    count(*) FILTER (epoch_us(received_at) - epoch_us(event_time) > 7200e6) AS n_late,
    avg(x) AS mean_x, avg(y) AS mean_y
FROM {LIVE_READINGS} GROUP BY ALL"""

STREAM_DRIFT_ALERTS = f"""
SELECT to_timestamp((floor(epoch(event_time) / 10800) - range) * 10800) AS window_start,
    count(*) AS n_readings, count(*) FILTER (distance > 20) AS n_far
FROM {LIVE_READINGS}, range(2) GROUP BY ALL HAVING n_far * 20 > n_readings"""

STREAM_KMEANS_DECAY = f"""
WITH RECURSIVE dated AS MATERIALIZED (
    SELECT *, {utc_day("received_at")} AS day, dense_rank() OVER (ORDER BY day) AS day_no
    FROM {READINGS}
),
models(day_no, cluster_id, n_readings, x, y, mass) AS (
    SELECT 0, cluster_id, 0::BIGINT, x, y, 0::DOUBLE FROM {model("live")}
    UNION ALL (
        WITH won AS (
            SELECT reading_id, p.x, p.y,
                min({{'d': {EUCLIDEAN}, 'id': c.cluster_id}}).id AS cluster_id
            FROM dated p JOIN models c ON p.day_no = c.day_no + 1 GROUP BY ALL
        )
        SELECT day_no + 1, cluster_id, count(p.x),
            coalesce((mass / 2 * c.x + sum(p.x)) / (mass / 2 + count(p.x)), c.x),
            coalesce((mass / 2 * c.y + sum(p.y)) / (mass / 2 + count(p.x)), c.y),
            mass / 2 + count(p.x)
        FROM models c LEFT JOIN won p USING (cluster_id)
        WHERE day_no < (SELECT max(day_no) FROM dated)
        GROUP BY day_no, cluster_id, c.x, c.y, mass
    )
)
SELECT day, cluster_id, n_readings, x, y, mass
FROM models JOIN (SELECT DISTINCT day, day_no FROM dated) USING (day_no)"""

STREAM_LATEST_CLUSTER = f"""
SELECT source_id, reading_id, event_time, cluster_id FROM {LIVE_READINGS}
WHERE source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY event_time DESC, reading_id DESC) = 1"""

STREAM_CLUSTER_TRANSITIONS = f"""
SELECT reading_id, source_id, event_time,
    lag(cluster_id) OVER (PARTITION BY source_id ORDER BY event_time, reading_id) AS from_id,
    cluster_id AS to_id
FROM {LIVE_READINGS} WHERE source_id IS NOT NULL
QUALIFY from_id != to_id"""
