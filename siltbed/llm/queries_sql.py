"""Straightforward DuckDB SQL reference implementations that compute the expected results of corpus queries."""

import string

from siltbed.llm.license_templates import WORD_PATTERN

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = f"regexp_extract_all({_LOWERED}, '{WORD_PATTERN}')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, width, unnest(starts) AS start, unnest([words[i:i + width - 1] FOR i IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts
          FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM docs))),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (SELECT doc_id, item, unnest(range(start, start + width)) AS word
          FROM places JOIN windows USING (width, passage))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS (
    SELECT *, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages FROM documents),
judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content,
           count(DISTINCT doc_id) OVER (PARTITION BY source, content) AS line_pages,
           content <> '' AND line_pages >= 3 AND line_pages / site_pages > 0.02 AS dropped
    FROM (SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text,
           count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY doc_id)
SELECT doc_id, source, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN rebuilt USING (doc_id)"""
