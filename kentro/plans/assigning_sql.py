"""DuckDB reference queries for the exact jobs in `assigning`."""

from kentro.plans.shared_sql import (
    EUCLIDEAN,
    POINTS,
    VECTORS,
    model,
    nearest,
    start,
    vector_distance,
)

ASSIGN_NEAREST = (
    f"SELECT point_id, cluster_id, distance FROM {nearest('points', model('live'))}"
)

CENTROID_DISTANCES = f"""
SELECT point_id, cluster_id, {EUCLIDEAN} AS distance FROM {POINTS} p, {model("coarse")} c"""

NEAREST_DISTANCE = f"""
SELECT point_id, coalesce(n.distance, 'inf'::DOUBLE) AS distance,
    coalesce(n.distance / nullif(sum(n.distance) OVER (), 0), 0) AS draw_chance
FROM {nearest("points", start("main"))} n"""

TOTAL_DISTANCE = f"""
WITH least AS (
    SELECT model_name, point_id, min({EUCLIDEAN}) AS d
    FROM {POINTS} p, model_centroids c GROUP BY ALL
)
SELECT model_name, k, count(d) AS n_points, coalesce(sum(d), 0) AS total,
    coalesce(sum(d * d), 0) AS total_squared
FROM (SELECT model_name, count(*)::INT AS k FROM model_centroids GROUP BY ALL)
LEFT JOIN least USING (model_name)
GROUP BY ALL"""

CLUSTER_MEANS = f"""
SELECT set_id, count(*) AS n_points, avg(x) AS x, avg(y) AS y
FROM {POINTS} WHERE set_id IS NOT NULL GROUP BY ALL"""

PER_SET_ASSIGN = f"""
SELECT point_id, set_id, cluster_id, distance
FROM {nearest(POINTS, "set_centroids", on="c.set_id = p.set_id")}"""

_WIDE_CODES = nearest(
    "usable",
    "vector_centroids",
    "model_name = 'wide'",
    vector_distance("features", "center"),
)
QUANTIZE_VECTORS = f"""
WITH usable AS MATERIALIZED {VECTORS}
SELECT vector_id, coalesce(cluster_id, -1) AS cluster_id, distance
FROM feature_vectors LEFT JOIN {_WIDE_CODES} USING (vector_id)"""
