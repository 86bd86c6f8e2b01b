"""Brute-force reference implementations of two of the `queries`, in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

LOWERED_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           list_distinct([
               array_to_string(words[start : start + 3], ' ')
               FOR start IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
           ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all({LOWERED_TEXT}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
),
postings AS (SELECT row, len(shingles) AS size, unnest(shingles) AS shingle FROM texts),
links AS MATERIALIZED (
    SELECT one.row, other.row AS other
    FROM postings AS one
    JOIN postings AS other ON one.shingle = other.shingle AND one.row <> other.row
    GROUP BY one.row, other.row, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT row, doc_id FROM texts
    UNION
    SELECT other, doc_id FROM reached JOIN links USING (row)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row = texts.row) AS component_id,
       (SELECT count(*) FROM links WHERE links.row = texts.row) AS n_links
FROM texts
"""

WORDS_SQL = rf"regexp_extract_all({LOWERED_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {WORDS_SQL} AS words FROM documents
),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([
               array_to_string(words[start : start + 9], ' ')
               FOR start IN generate_series(1, greatest(len(words) - 9, least(len(words), 1)))
           ]) AS phrase
    FROM (SELECT item_id, {WORDS_SQL} AS words FROM benchmark)
),
phrases AS (
    SELECT row, unnest(starts) AS start,
           unnest([array_to_string(words[place : place + size - 1], ' ') FOR place IN starts])
               AS phrase
    FROM (
        SELECT *, generate_series(1, len(words) - size + 1) AS starts
        FROM texts, (SELECT DISTINCT size FROM windows)
    )
),
hits AS (
    SELECT row, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT row, item_id, unnest(range(start, start + size)) AS place
        FROM phrases
        JOIN windows USING (phrase)
    )
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits USING (row)
"""
