"""DuckDB reference queries for the results of :mod:`shelfgraph.llm.jobs` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

from shelfgraph.llm.jobs import SITE_RULES
from shelfgraph.llm.url_filter import BANNED_HOST_WORDS

_TO_LOWER = f"'{ascii_uppercase}', '{ascii_lowercase}'"

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), {_TO_LOWER}) AS normalised FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""

URL_VERDICTS = f"""
WITH urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_TO_LOWER}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
ruled AS (
    SELECT urls.*, rules.host || rules.path AS rule, rules.verdict,
        regexp_extract_all(urls.host, '[a-z]+') AS words,
        list_filter(words, lambda word: word IN {BANNED_HOST_WORDS}) AS banned
    FROM urls LEFT JOIN ({SITE_RULES}) rules
        ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, if(banned = [], 'allow', 'block')) AS verdict,
    if(rule IS NULL, banned[1], NULL) AS banned_word
FROM ruled
"""

# The columns of ``quality_rule_verdicts`` that do not depend on the isolation forest.
BASE_RULE_STATISTICS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        string_split(body, chr(10)) AS all_lines,
        list_filter(all_lines, lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (FROM windows WHERE three NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS covered FROM repeated GROUP BY doc_id) USING (doc_id)
"""
