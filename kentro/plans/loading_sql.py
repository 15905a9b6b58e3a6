"""DuckDB reference queries for the jobs in `loading`."""

from kentro.plans.shared_sql import (
    EUCLIDEAN,
    FINISHED_FOLDERS,
    FOLDER_CENTROIDS,
    IN_RANGE,
    PARSED_LINES,
    with_coordinates,
)

READ_POINTS = f"""
SELECT line_id, status, if(status = 'good', x, NULL) AS x, if(status = 'good', y, NULL) AS y,
    if(status = 'good' AND len(tokens) > 2, array_to_string(tokens[3:], ' '), NULL) AS extra
FROM (
    SELECT *, string_split(line, ' ') AS tokens, CASE
        WHEN x IS NULL OR y IS NULL THEN 'malformed'
        WHEN {IN_RANGE} THEN 'good'
        ELSE 'out_of_range' END AS status
    FROM {PARSED_LINES}
)"""

CHECK_INPUT_FILES = f"""
SELECT input_path, file_name, count(*) AS n_lines, count(*) FILTER (bad) AS n_bad,
    min(line_no) FILTER (bad) AS first_bad_no,
    arg_min(line, line_no) FILTER (bad) AS first_bad_line,
    NOT bool_or(bool_or(bad)) OVER (PARTITION BY input_path) AS input_ok
FROM (
    SELECT *, ({IN_RANGE}) IS NOT TRUE AS bad,
        row_number() OVER (PARTITION BY input_path, file_name ORDER BY line_id) AS line_no
    FROM {PARSED_LINES}
)
GROUP BY input_path, file_name"""

CHECK_MODEL_FOLDERS = rf"""
SELECT output_path, phase, step, count(*) FILTER (file_name = '_SUCCESS') > 0 AS finished,
    count(line) AS n_lines, count(*) FILTER (bad) AS n_bad,
    arg_min(file_name, line_id) FILTER (bad) AS first_bad_file,
    arg_min(line, line_id) FILTER (bad) AS first_bad_line,
    count(DISTINCT TRY_CAST(split_part(line, chr(9), 1) AS INT))
        FILTER (NOT bad)::INT AS n_centroids,
    finished AND n_bad = 0 AND n_centroids > 0 AS model_ok
FROM (
    SELECT *, line IS NOT NULL
        AND (regexp_matches(line, '^[0-9]{{1,9}}\t') AND {IN_RANGE}) IS NOT TRUE AS bad
    FROM {with_coordinates("centroid_lines", "split_part(line, chr(9), 2)")}
)
GROUP BY output_path, phase, step"""

READ_CENTROIDS = f"""
SELECT * FROM {FOLDER_CENTROIDS} JOIN {FINISHED_FOLDERS} USING (output_path, phase, step)"""

CENTROID_SHIFT = f"""
WITH saved AS (SELECT * FROM ({READ_CENTROIDS}) WHERE phase = 'lloyd')
SELECT output_path, p.step, cluster_id, {EUCLIDEAN} AS shift
FROM saved p JOIN saved c USING (output_path, cluster_id)
WHERE p.step = c.step::BIGINT + 1"""

VANISHED_CENTROIDS = f"""
WITH saved AS (SELECT * FROM ({READ_CENTROIDS}) WHERE phase = 'lloyd'),
expected AS (
    SELECT output_path, later.step, cluster_id, x, y
    FROM saved JOIN {FINISHED_FOLDERS} later USING (output_path, phase)
    WHERE later.step = saved.step::BIGINT + 1
)
SELECT * FROM expected ANTI JOIN saved USING (output_path, step, cluster_id)"""

COUNT_MOVED = f"""
WITH finished AS (SELECT * FROM {FINISHED_FOLDERS} WHERE phase = 'lloyd'),
runs AS (
    SELECT output_path, max(finished.step) AS last_step
    FROM (SELECT DISTINCT output_path FROM centroid_lines) LEFT JOIN finished USING (output_path)
    GROUP BY ALL
),
counted AS (
    SELECT *,
        CASE WHEN last_step IS NOT NULL THEN (
            SELECT count(*)::INT FROM {FOLDER_CENTROIDS} f
            WHERE f.output_path = runs.output_path AND phase = 'lloyd' AND step = last_step
        ) END AS n_clusters,
        CASE WHEN EXISTS (
            FROM finished f WHERE f.output_path = runs.output_path AND step = last_step - 1
        ) THEN (
            SELECT count(*) FROM ({CENTROID_SHIFT}) s
            WHERE s.output_path = runs.output_path AND step = last_step AND shift > 0.01
        ) END AS n_moved
    FROM runs
)
SELECT *, coalesce(n_moved = 0, false) AS converged FROM counted"""

PLAN_RESTARTS = f"""
WITH last AS (
    FROM ({CHECK_MODEL_FOLDERS}) WHERE finished AND phase IN ('init', 'lloyd')
    QUALIFY row_number() OVER (PARTITION BY output_path ORDER BY phase = 'init', step DESC) = 1
)
SELECT output_path, phase, step,
    CASE WHEN phase IS NULL THEN 'draw_start' WHEN n_centroids = 0 THEN 'give_up'
        WHEN phase = 'init' THEN 'finish_start' WHEN step < 10 THEN 'iterate' ELSE 'label'
    END AS action,
    greatest(10 - if(phase = 'lloyd', step::BIGINT, 0), 0) AS iterations_left,
    n_centroids, n_lines - n_bad - n_centroids AS n_repeats, first_bad_line
FROM (SELECT DISTINCT output_path FROM centroid_lines) LEFT JOIN last USING (output_path)"""
