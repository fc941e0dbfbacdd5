"""Brute-force DuckDB reference queries for the corpus jobs, intended for small tables."""

BASE_LICENSE_PHRASES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place, concat_ws(
        ' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text, ''
    ) AS phrase
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), places AS (
    SELECT doc_id, place, CASE
        WHEN phrase = 'under the mit license ' THEN 'mit'
        WHEN phrase = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(phrase, 'cc by nc ') THEN 'cc-by-nc'
    END AS license
    FROM ahead WHERE license IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id, n_words
"""

SHINGLE_COMPONENTS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
        lead(word, 4) OVER text
    ) AS shingle
    FROM numbered WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR lead(word, 4) OVER text IS NOT NULL
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlapping AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM overlapping JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

RESPONSES_AND_REVISITS = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digest, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32
        ] FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

COSINE_COMPONENTS = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable AS a, usable AS b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION SELECT vec_id, other FROM reach JOIN links ON reached = one
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    min(reached) AS component_id, min(reached) = vec_id AS kept
FROM reach GROUP BY vec_id
"""
