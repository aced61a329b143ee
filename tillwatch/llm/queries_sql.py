"""DuckDB equivalents of the corpus queries, where they can be expressed in SQL."""

_PLAIN_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_COUNTS = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS_SQL} AS words, least(len(words), 10) AS length FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item_id, length, words[start:start + length - 1] AS phrase
    FROM items, range(1, len(words) - length + 2) starts(start) WHERE length > 0),
phrases AS (
    SELECT doc_id, unnest([{{'start': start, 'phrase': words[start:start + length - 1]}}
        FOR start IN range(1, len(words) - length + 2)], max_depth := 2)
    FROM texts, (SELECT DISTINCT length FROM windows)),
hits AS (SELECT doc_id, item_id, unnest(range(start, start + length)) AS word FROM phrases JOIN windows USING (phrase))
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

ARCHIVE_RECORDS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(original > page_id, 'revisit', 'response') AS record_type, if(original > page_id, original, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) FILTER (strlen(html) >= 1000) OVER (PARTITION BY html) AS original
    FROM pages)"""
