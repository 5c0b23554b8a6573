"""DuckDB reference queries for the exact jobs. The tests compare each job's output against its query."""

_WORDS_CTE = r"""
split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words FROM split)
"""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark
),
split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS list
    FROM texts
),
sizes AS (SELECT DISTINCT least(len(list), 10) AS size FROM split WHERE is_item AND len(list) > 0),
starts AS (SELECT *, unnest(range(1, len(list) - size + 2)) AS place FROM split, sizes),
runs AS (
    SELECT is_item, id, size, place, array_to_string(list[place:place + size - 1], ' ') AS run
    FROM starts WHERE NOT is_item OR size = least(len(list), 10)
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM runs d JOIN runs i ON i.run = d.run
    WHERE i.is_item AND NOT d.is_item
)
SELECT
    id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(list) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""

SUBSTRING_DEDUP_SQL = f"""
WITH {_WORDS_CTE},
runs AS (
    SELECT *, sha256(
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ) AS run
    FROM words
),
judged AS (SELECT *, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM runs),
marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS goes FROM judged)
SELECT
    doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

JACCARD_CLASSES_SQL = f"""
WITH {_WORDS_CTE},
shingles AS (
    SELECT DISTINCT doc_id, coalesce(lower(
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    ), '') AS shingle
    FROM documents LEFT JOIN words USING (doc_id)
    QUALIFY coalesce(place, 1) <= greatest(n_words - 4, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
classes AS (
    WITH RECURSIVE reach AS (
        SELECT doc_id, other FROM links
        UNION
        SELECT reach.doc_id, links.other FROM reach JOIN links ON links.doc_id = reach.other
    )
    SELECT doc_id, min(other) AS class_id FROM reach GROUP BY doc_id
)
SELECT doc_id, class_id, count(*) - 1 AS n_links FROM classes JOIN links USING (doc_id) GROUP BY doc_id, class_id
"""
