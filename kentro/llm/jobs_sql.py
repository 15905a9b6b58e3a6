"""DuckDB reference queries for the exact jobs in `jobs`. The queries are deliberately naive."""

_TEXTS = """(
    SELECT doc_id, translate(
        coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM documents
)"""

ARCHIVED_PAGES = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < response_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', response_id, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20"""


def _components_sql(n_words: int, percent: int) -> str:
    """Build a query that returns each document's `shingles` and `component_id`."""
    return rf"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(list_transform(
        range(greatest(len(words) - {n_words} + 1, least(len(words), 1))),
        lambda i: array_to_string(words[i + 1 : i + {n_words}], ' ')))) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words FROM {_TEXTS})
),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= {percent} * (a.size + b.size - count(*))
),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT *, (SELECT min(found) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id
FROM sets"""


NEAR_DUPLICATE_GROUPS = f"""
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM ({_components_sql(n_words=5, percent=75)})"""

MINHASH_GROUPS = f"""
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM ({_components_sql(n_words=3, percent=85)})"""

# The leading columns of `license_report`, which depend only on phrase matches.
LICENSE_MENTIONS = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM {_TEXTS}
),
mentions AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public'
            AND lead(word, 2) OVER text = 'license' THEN 'gpl' END AS label
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id) GROUP BY doc_id, n_words"""

LATIN_WORDS = f"""(
    SELECT doc_id, unnest(regexp_extract_all(lowered, '[A-Za-zÀ-ÿ]+')) AS word FROM {_TEXTS}
)"""


def variant_report_sql(words_relation: str) -> str:
    """Build the reference query for `jobs.variant_report`.

    Words one edit apart are found by a self-join on wildcard patterns, in which a `?` replaces one
    letter or is inserted at any position.
    """
    return f"""
WITH RECURSIVE vocabulary AS MATERIALIZED (
    SELECT word, count(*) AS n FROM {words_relation} WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
places AS (SELECT *, unnest(range(length(word) + 1)) AS i FROM vocabulary),
gapped AS (
    SELECT word, n, left(word, i) || '?' || substr(word, i + 1) AS pattern FROM places
    UNION SELECT word, n, left(word, i) || '?' || substr(word, i + 2) FROM places
),
near AS (
    SELECT DISTINCT a.word, b.word AS other, b.n AS other_n
    FROM gapped a JOIN gapped b USING (pattern) WHERE a.word != b.word
),
formed AS MATERIALIZED (
    SELECT word, n, count(other) AS n_near,
        first(other ORDER BY other_n DESC, other) FILTER (other_n >= 2 * n) AS form,
        max(other_n) FILTER (other_n >= 2 * n) AS form_n
    FROM vocabulary LEFT JOIN near USING (word) GROUP BY word, n
),
followed(word, root, onward) AS (
    SELECT word, word, form FROM formed
    UNION ALL SELECT followed.word, onward, form FROM followed JOIN formed ON onward = formed.word
)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN followed USING (word) WHERE onward IS NULL"""


SPELLING_VARIANTS = variant_report_sql(LATIN_WORDS)

WORD_LISTS = r"""(
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def periodic_report_sql(word_lists_relation: str) -> str:
    """Build the reference query for `jobs.periodic_report`.

    Equal words in a document are paired by a self-join, and consecutive pairs with the same
    distance are grouped into runs (gaps and islands).
    """
    return f"""
WITH texts AS MATERIALIZED (FROM {word_lists_relation}),
placed AS MATERIALIZED (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS i FROM texts
),
pairs AS (
    SELECT doc_id, a.i, b.i - a.i AS gap,
        a.i - row_number() OVER (PARTITION BY doc_id, gap ORDER BY a.i) AS stretch
    FROM placed a JOIN placed b USING (doc_id, word) WHERE a.i < b.i
),
stretches AS (
    SELECT doc_id, min(i) AS start, count(*) + gap AS length, gap
    FROM pairs GROUP BY doc_id, gap, stretch HAVING length >= greatest(6, 4 * gap)
),
runs AS MATERIALIZED (SELECT doc_id, start, length, min(gap) AS period FROM stretches GROUP BY ALL),
listed AS (
    SELECT doc_id, count(*) AS n, first(runs ORDER BY length / period DESC, start, period) AS best,
        string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
            AS lines
    FROM runs GROUP BY doc_id
),
dropped AS (SELECT doc_id, unnest(range(start + period, start + length)) AS i FROM runs),
kept AS (
    SELECT doc_id, string_agg(word, ' ' ORDER BY i) AS collapsed
    FROM placed ANTI JOIN dropped USING (doc_id, i) GROUP BY doc_id
)
SELECT doc_id, coalesce(n, 0) AS n_runs, best.start, best.length, best.period,
    1000 * best.length // best.period AS exponent_milli,
    sha256(coalesce(lines, '')) AS runs_sha256, sha256(coalesce(collapsed, '')) AS collapsed_sha256
FROM texts LEFT JOIN listed USING (doc_id) LEFT JOIN kept USING (doc_id)"""


PERIODIC_RUNS = periodic_report_sql(WORD_LISTS)
