"""DuckDB reference SQL giving the expected results of the corpus queries expressible in SQL."""

_WORD = r"[^\x20\x09-\x0D]+"
_PLAIN_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_WORD}') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

WORDS_OUTSIDE_REPEATS = f"""
WITH
worded AS (SELECT doc_id, regexp_extract_all({_TEXT}, '{_WORD}') AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest([array_to_string(words[i:i + 34], ' ')
                   FOR i IN generate_series(1, len(words))]) AS passage
    FROM worded),
marked AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM placed),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS is_cut
    FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE is_cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT is_cut), ''))
           AS kept_sha256
FROM worded LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

BENCHMARK_HITS = f"""
WITH
worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{_PLAIN_WORD}') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT}, '{_PLAIN_WORD}') AS words,
           least(len(words), 13) AS width
    FROM benchmark WHERE len(words) > 0),
wanted AS (
    SELECT CAST(item_id AS VARCHAR) AS item,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM items),
stretches AS (
    SELECT doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS hit
    FROM stretches JOIN wanted USING (passage))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""
