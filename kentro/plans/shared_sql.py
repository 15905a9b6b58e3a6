"""Building blocks for the DuckDB reference queries that the tests compare job results against.

The queries are deliberately naive: points are cross joined with centroids, and fits use recursive
CTEs. Each function returns a SQL expression, a query or a list of CTEs.
"""

from __future__ import annotations

# Parquet statistics exclude NaN, so DuckDB may optimize away a range check that NaN would fail.
IN_RANGE = "isfinite(x + y) AND abs(x) < 1e100 AND abs(y) < 1e100"
POINTS = f"(SELECT * FROM points WHERE {IN_RANGE})"
READINGS = f"(SELECT DISTINCT * FROM point_feed WHERE {IN_RANGE})"
VECTORS = """(SELECT * FROM feature_vectors
    WHERE len(features) = 16 AND len(list_filter(features, lambda v: abs(v) < 1e100)) = 16)"""

EUCLIDEAN = "sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))"
CITY_BLOCK = "(abs(p.x - c.x) + abs(p.y - c.y))"


def model(name: str) -> str:
    return f"(SELECT cluster_id, x, y FROM model_centroids WHERE model_name = '{name}')"


def start(name: str) -> str:
    return f"(SELECT cluster_id, x, y FROM start_centroids WHERE start_name = '{name}')"


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def vector_distance(a: str, b: str) -> str:
    return f"list_distance({a}, {b})"


def nearest(
    points: str, centroids: str, on: str = "true", distance_expr: str = EUCLIDEAN
) -> str:
    """Add each point's nearest `cluster_id` and `distance`, or -1 and null if no distance is finite."""
    return f"""(
        SELECT * EXCLUDE (best), coalesce(best.id, -1) AS cluster_id, best.d AS distance
        FROM (
            SELECT p.*, (
                SELECT min({{'d': {distance_expr}, 'id': c.cluster_id}})
                FROM {centroids} c WHERE {on} AND isfinite({distance_expr})
            ) AS best
            FROM {points} p
        )
    )"""


def lloyd(
    points: str,
    initial_centroids: str,
    tol: float = 0.01,
    max_iter: int | None = None,
    weight: str = "1",
) -> str:
    """Build the Lloyd CTEs `steps` and `fitted` (the last step), keyed by `fit` in both inputs."""
    return f"""
    members AS MATERIALIZED (SELECT row_number() OVER () AS member, * FROM {points}),
    steps(fit, step, cluster_id, x, y, n_points, total_weight, shift) AS (
        SELECT fit, 0, cluster_id, x::DOUBLE, y::DOUBLE, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE
        FROM {initial_centroids}
        UNION ALL (
            WITH moving AS (
                SELECT * FROM steps WHERE {f"step < {max_iter}" if max_iter else "true"}
                QUALIFY step = 0 OR max(shift) OVER (PARTITION BY fit) > {tol}
            ),
            won AS (
                SELECT fit, member, p.x, p.y, ({weight})::DOUBLE AS w,
                    min({{'d': {EUCLIDEAN}, 'id': c.cluster_id}}).id AS cluster_id
                FROM members p JOIN moving c USING (fit) GROUP BY ALL
            ),
            means AS (
                SELECT fit, cluster_id, sum(w * x) / sum(w) AS x, sum(w * y) / sum(w) AS y,
                    count(*) AS n, sum(w) AS w
                FROM won GROUP BY ALL
            )
            SELECT fit, c.step + 1, cluster_id, p.x, p.y, p.n, p.w, {EUCLIDEAN}
            FROM means p JOIN moving c USING (fit, cluster_id)
        )
    ),
    fitted AS (
        SELECT *, step AS n_iter FROM steps WHERE step > 0
        QUALIFY step = max(step) OVER (PARTITION BY fit)
    )"""


def as_single_fit(relation: str) -> str:
    """Add a constant `fit` key so that the relation is treated as a single fit."""
    return f"(SELECT 0 AS fit, * FROM {relation})"


def parse_double(token: str) -> str:
    """Build an expression that parses a token as a double, returning null if it is invalid."""
    hex_pattern = r"([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?"
    sign, int_part, frac_part, exponent = (
        f"regexp_extract(t, '{hex_pattern}', {i})" for i in range(1, 5)
    )
    return rf"""list_transform(
        [regexp_replace({token}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')],
        lambda t: CASE
            WHEN regexp_full_match(t, '[+-]?(NaN|Infinity)') THEN TRY_CAST(ltrim(t, '+') AS DOUBLE)
            WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
                THEN coalesce(TRY_CAST(rtrim(t, 'dDfF') AS DOUBLE), 'inf'::DOUBLE)
            WHEN regexp_full_match(t, '{hex_pattern}') THEN if({sign} = '-', -1, 1)
                * TRY_CAST('0x' || {int_part} || {frac_part} AS UBIGINT)::DOUBLE
                * pow(2, TRY_CAST({exponent} AS DOUBLE) - 4 * length({frac_part}))
        END
    )[1]"""


def with_coordinates(relation: str, text: str = "line") -> str:
    """Add `x` and `y` columns to the relation, parsed from the first two tokens of `text`."""
    x, y = (
        parse_double(f"string_split({text}, ' ')[{position}]") for position in (1, 2)
    )
    return f"(SELECT *, {x} AS x, {y} AS y FROM {relation})"


PARSED_LINES = with_coordinates("point_lines")
GOOD_LINES = f"(SELECT * FROM {PARSED_LINES} WHERE {IN_RANGE})"

FOLDER_CENTROIDS = rf"""(
    SELECT output_path, phase, step, TRY_CAST(split_part(line, chr(9), 1) AS INT) AS cluster_id,
        arg_max(x, line_id) AS x, arg_max(y, line_id) AS y, count(*) AS n_lines
    FROM {with_coordinates("centroid_lines", "split_part(line, chr(9), 2)")}
    WHERE regexp_matches(line, '^[0-9]{{1,9}}\t') AND {IN_RANGE}
    GROUP BY ALL
)"""
FINISHED_FOLDERS = """(
    SELECT DISTINCT output_path, phase, step FROM centroid_lines WHERE file_name = '_SUCCESS'
)"""

LIVE_POINTS = nearest(POINTS, model("live"))
LIVE_READINGS = nearest(
    f"(SELECT * FROM {READINGS} WHERE event_time IS NOT NULL)", model("live")
)
