"""DuckDB reference implementations of the corpus queries, used to compute expected results in tests."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_UPPER_TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_NORMALIZED_WORDS_EXPR = rf"regexp_extract_all(translate(coalesce(text, ''), {_UPPER_TO_LOWER}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _windows(table: str, key: str, size: int | str) -> str:
    """Build SQL for each sliding window (``passage``) of ``size`` words per ``key``, with its offset (``place``)."""
    return f"""
    SELECT * EXCLUDE (word, n), string_agg(word, ' ')
        OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {size} - 1 FOLLOWING) AS passage
    FROM (SELECT * EXCLUDE (words), len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM {table})
    QUALIFY place + {size} <= n
    """


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
windows AS ({_windows("texts", "doc_id", 50)}),
late AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM late),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words FROM documents),
items AS (
    SELECT row_number() OVER () AS item_no, item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS_EXPR} AS words,
        least(len(words), 10) AS size
    FROM benchmark
),
item_windows AS (SELECT item_id, size, passage FROM ({_windows("items", "item_no", "size")})),
sized AS (SELECT * FROM texts, (SELECT DISTINCT size FROM item_windows)),
windows AS ({_windows("sized", "doc_id, size", "size")}),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM windows JOIN item_windows USING (size, passage)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

TEXT_STATISTICS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_EXPR} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS ({_windows("(SELECT doc_id, words FROM texts)", "doc_id", 3)}),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM repeated),
totals AS (SELECT doc_id, count(DISTINCT place) AS n_covered FROM covered GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN totals USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH urls AS (
    SELECT page_id, translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 1), {_UPPER_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path
    FROM pages
)
SELECT page_id, host, path,
    CASE
        WHEN ends_with('.' || host, '.example.net') AND starts_with(path, '/en/') THEN 'example.net/en/'
        WHEN ends_with('.' || host, '.example.com') AND starts_with(path, '/de/') THEN 'example.com/de/'
        WHEN ends_with('.' || host, '.org') AND starts_with(path, '/fr/') THEN 'org/fr/'
        WHEN ends_with('.' || host, '.net') AND starts_with(path, '/') THEN 'net/'
    END AS rule,
    if(rule IN ('net/', 'example.com/de/'), 'block', 'allow') AS verdict
FROM urls
"""
