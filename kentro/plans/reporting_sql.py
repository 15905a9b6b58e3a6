"""DuckDB reference queries for the jobs in `reporting` that produce exact results."""

from kentro.plans.shared_sql import (
    EUCLIDEAN,
    LIVE_POINTS,
    LIVE_READINGS,
    POINTS,
    VECTORS,
    model,
    nearest,
    utc_day,
    vector_distance,
)

CLUSTER_PROFILE = f"""
SELECT cluster_id, count(point_id) AS n_points, count(DISTINCT set_id) AS n_sets,
    avg(p.x) AS mean_x, avg(p.y) AS mean_y,
    min(p.x) AS min_x, max(p.x) AS max_x, min(p.y) AS min_y, max(p.y) AS max_y,
    avg(distance) AS mean_distance, max(distance) AS max_distance,
    coalesce(sum(distance * distance), 0) AS cost
FROM {model("live")} c LEFT JOIN {LIVE_POINTS} p USING (cluster_id)
GROUP BY cluster_id"""

_TWO_NEAREST = f"""
SELECT point_id, cluster_id, {EUCLIDEAN} AS distance,
    lead(cluster_id) OVER nearest_first AS second_id,
    lead(distance) OVER nearest_first AS second_distance
FROM {POINTS} p, {model("live")} c
WINDOW nearest_first AS (PARTITION BY point_id ORDER BY distance, cluster_id)
QUALIFY row_number() OVER nearest_first = 1"""

BOUNDARY_POINTS = (
    f"SELECT * FROM ({_TWO_NEAREST}) WHERE distance >= 0.8 * second_distance"
)

CENTROID_REMOVAL_COST = f"""
SELECT cluster_id, count(point_id) AS n_points,
    coalesce(sum(pow(second_distance, 2) - pow(distance, 2)), 0) AS removal_cost,
    first(second_id ORDER BY takers DESC, second_id) AS heir_id
FROM {model("live")} LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY cluster_id, second_id) AS takers FROM ({_TWO_NEAREST})
) USING (cluster_id)
GROUP BY cluster_id"""

SET_CLUSTER_MIX = f"""
SELECT set_id, count(*) AS n_points, count(DISTINCT cluster_id) AS n_clusters,
    first(cluster_id ORDER BY fellows DESC, cluster_id) AS main_id,
    max(fellows) / count(*) AS main_share, entropy(cluster_id) AS entropy
FROM (SELECT *, count(*) OVER (PARTITION BY set_id, cluster_id) AS fellows FROM {LIVE_POINTS})
WHERE set_id IS NOT NULL
GROUP BY set_id"""

_MAIN_VECTORS = nearest(
    "usable",
    "vector_centroids",
    "model_name = 'main'",
    vector_distance("features", "center"),
)
CLUSTER_FEATURE_CONTRAST = f"""
WITH usable AS MATERIALIZED {VECTORS},
coordinates AS (
    SELECT cluster_id, range::INT AS dim, features[range + 1] AS value
    FROM {_MAIN_VECTORS}, range(16)
),
overall AS (
    SELECT dim, avg(value) AS middle, nullif(stddev_pop(value), 0) AS deviation
    FROM coordinates GROUP BY dim
)
SELECT cluster_id, dim, count(*) AS n_points, avg(value) AS mean,
    avg((value - middle) / deviation) AS contrast
FROM coordinates JOIN overall USING (dim) GROUP BY ALL"""

CLUSTER_OUTLIERS = f"""
SELECT point_id, cluster_id, distance,
    avg(distance) OVER own + 3 * stddev_pop(distance) OVER own AS threshold
FROM {LIVE_POINTS}
WINDOW own AS (PARTITION BY cluster_id)
QUALIFY distance > threshold AND distance > min(distance) OVER own"""

CLUSTER_EXEMPLARS = f"""
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY distance, point_id))::INT AS rank,
    point_id, x, y, distance, n_points
FROM (
    SELECT cluster_id, x, y, distance, min(point_id) AS point_id, count(*) AS n_points
    FROM {LIVE_POINTS} GROUP BY ALL
)
QUALIFY rank <= 5"""

CLUSTER_TOP_TAGS = f"""
SELECT cluster_id,
    (row_number() OVER (PARTITION BY cluster_id ORDER BY n_points DESC, tag))::INT AS rank,
    tag, n_points,
    (n_points / sum(n_points) OVER (PARTITION BY cluster_id))
        / (sum(n_points) OVER (PARTITION BY tag) / sum(n_points) OVER ()) AS lift
FROM (
    SELECT cluster_id, lower(trim(tag, ' ')) AS tag, count(*) AS n_points
    FROM {LIVE_POINTS} GROUP BY 1, 2
)
WHERE tag != ''
QUALIFY rank <= 5"""

CLUSTER_DRIFT_DAILY = f"""
WITH daily AS (
    SELECT *, n_readings / sum(n_readings) OVER (PARTITION BY day) AS share
    FROM (
        SELECT {utc_day("event_time")} AS day, cluster_id, count(*) AS n_readings,
            avg(x) AS x, avg(y) AS y
        FROM {LIVE_READINGS} GROUP BY ALL
    )
)
SELECT p.day, p.cluster_id, p.n_readings, p.share,
    CASE WHEN p.day - 1 IN (SELECT day FROM daily) THEN coalesce(b.share, 0) END AS previous_share,
    if({EUCLIDEAN} < 1e-9, 0, {EUCLIDEAN}) AS shift
FROM daily p
JOIN {model("live")} c ON c.cluster_id = p.cluster_id
LEFT JOIN daily b ON b.cluster_id = p.cluster_id AND b.day = p.day - 1"""

MODEL_QUALITY = f"""
WITH won AS (
    SELECT model_name, point_id, p.x, p.y, min({{'d': {EUCLIDEAN}, 'id': cluster_id}}).id AS id
    FROM {POINTS} p, model_centroids c GROUP BY ALL
),
means AS (SELECT model_name, id, avg(x) AS x, avg(y) AS y FROM won GROUP BY ALL),
clusters AS (
    SELECT model_name, id, c.x, c.y, count(*) AS n, avg({EUCLIDEAN}) AS spread,
        sum(pow({EUCLIDEAN}, 2)) AS scatter
    FROM won p JOIN means c USING (model_name, id) GROUP BY ALL
),
worst AS (
    SELECT model_name, p.id, max((p.spread + c.spread) / {EUCLIDEAN}) AS ratio
    FROM clusters p JOIN clusters c USING (model_name) WHERE p.id != c.id GROUP BY ALL
)
SELECT model_name, count(*)::INT AS n_clusters, sum(scatter) AS within_ss,
    sum(n * pow({EUCLIDEAN}, 2)) AS between_ss,
    (between_ss / nullif(n_clusters - 1, 0))
        / nullif(within_ss / nullif(sum(n) - n_clusters, 0), 0) AS calinski_harabasz,
    if(isfinite(avg(ratio)), avg(ratio), NULL) AS davies_bouldin
FROM clusters p LEFT JOIN worst USING (model_name, id),
    (SELECT avg(x) AS x, avg(y) AS y FROM {POINTS}) c
GROUP BY model_name"""

SILHOUETTE_SQUARED = f"""
WITH won AS {LIVE_POINTS},
clusters AS (
    SELECT cluster_id, count(*) AS n, avg(x) AS x, avg(y) AS y, var_pop(x) + var_pop(y) AS variance
    FROM won GROUP BY ALL
),
scores AS (
    SELECT point_id, p.cluster_id,
        max((pow({EUCLIDEAN}, 2) + variance) * n / nullif(n - 1, 0))
            FILTER (c.cluster_id = p.cluster_id) AS a,
        min(pow({EUCLIDEAN}, 2) + variance) FILTER (c.cluster_id != p.cluster_id) AS b
    FROM won p, clusters c GROUP BY ALL
)
SELECT cluster_id, count(*) AS n_points,
    avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM scores GROUP BY ALL"""

CLUSTER_LABEL_AGREEMENT = f"""
WITH labelled AS MATERIALIZED (SELECT * FROM {VECTORS} WHERE class_label IS NOT NULL),
won AS (
    SELECT model_name, vector_id, class_label,
        min({{'d': {vector_distance("features", "center")}, 'id': cluster_id}}).id AS id
    FROM labelled, vector_centroids GROUP BY ALL
),
cells AS (
    SELECT *, sum(n) OVER (PARTITION BY model_name) AS total,
        sum(n) OVER (PARTITION BY model_name, id) AS a,
        sum(n) OVER (PARTITION BY model_name, class_label) AS b,
        row_number() OVER (PARTITION BY model_name, id ORDER BY n DESC) AS place
    FROM (SELECT model_name, id, class_label, count(*)::DOUBLE AS n FROM won GROUP BY ALL)
),
sums AS (
    SELECT model_name, total, sum(n) FILTER (place = 1) AS pure,
        sum(n * ln(n * total / (a * b))) AS information,
        sum(n * ln(total / a) + n * ln(total / b)) / 2 AS entropy,
        sum(n * (n - 1) / 2) AS together, sum(n * (a + b - 2) / 4) AS highest,
        sum(n * (a - 1) / 2) * sum(n * (b - 1) / 2) / nullif(total * (total - 1) / 2, 0) AS expected
    FROM cells GROUP BY model_name, total
)
SELECT model_name, total::BIGINT AS n_vectors, pure / total AS purity,
    coalesce(information / nullif(entropy, 0), 1) AS nmi,
    coalesce((together - expected) / nullif(highest - expected, 0), 1) AS adjusted_rand
FROM sums"""
