"""DuckDB reference queries for the exact jobs in `applications` that can be expressed in SQL."""

from kentro.plans.shared_sql import (
    READINGS,
    VECTORS,
    lloyd,
    nearest,
    as_single_fit,
    start,
    utc_day,
    vector_distance,
)

NEAREST_CENTROID_CLASSIFIER = f"""
WITH usable AS MATERIALIZED {VECTORS},
means AS (
    SELECT class_label AS predicted, list(value ORDER BY dim) AS center
    FROM (
        SELECT class_label, range AS dim, avg(features[range]) AS value
        FROM usable, range(1, 17) WHERE class_label IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT vector_id, predicted, {vector_distance("features", "center")} AS distance
FROM usable, means WHERE class_label IS NULL
QUALIFY row_number() OVER (PARTITION BY vector_id ORDER BY distance, predicted) = 1"""

_QUADRANT_CENTROIDS = as_single_fit(
    "(VALUES (0, -1, -1), (1, -1, 1), (2, 1, -1), (3, 1, 1)) c(cluster_id, x, y)"
)
CUSTOMER_SEGMENTS = f"""
WITH RECURSIVE customers AS (
    SELECT o_custkey, spend, (max(last_day) OVER () - last_day)::INT AS idle_days
    FROM (
        SELECT o_custkey, sum(o_totalprice) AS spend, max({utc_day("o_orderdate")}) AS last_day
        FROM orders
        WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
            AND isfinite(o_totalprice) AND abs(o_totalprice) < 1e100
        GROUP BY ALL
    )
),
scaled AS (
    SELECT *,
        coalesce((spend - avg(spend) OVER ()) / nullif(stddev_pop(spend) OVER (), 0), 0) AS x,
        coalesce(
            (idle_days - avg(idle_days) OVER ()) / nullif(stddev_pop(idle_days) OVER (), 0), 0
        ) AS y
    FROM customers
),
{lloyd(as_single_fit("scaled"), _QUADRANT_CENTROIDS)}
SELECT o_custkey, spend, idle_days, cluster_id FROM {nearest("scaled", "fitted")}"""

_IN_TRAINING_PERIOD = f"{utc_day('received_at')} < DATE '2025-03-11'"
NOVELTY_SCORING = f"""
WITH RECURSIVE early AS (SELECT * FROM {READINGS} WHERE {_IN_TRAINING_PERIOD}),
later AS (SELECT * FROM {READINGS} WHERE NOT {_IN_TRAINING_PERIOD}),
{lloyd(as_single_fit("early"), as_single_fit(start("main")))},
radii AS (
    SELECT cluster_id, list_sort(list(distance))[(99 * count(*) + 99) // 100] AS reach
    FROM {nearest("early", "fitted")} GROUP BY ALL
)
SELECT reading_id, cluster_id, distance, coalesce(reach, 0) AS radius, distance > radius AS is_novel
FROM {nearest("later", "fitted")} LEFT JOIN radii USING (cluster_id)"""
