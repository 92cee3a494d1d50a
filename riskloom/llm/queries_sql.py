"""Simple DuckDB SQL reference implementations of selected corpus queries, used by tests to verify results."""

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT_SQL = _LOWER_SQL.format("coalesce(text, '')")

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles one JOIN shingles other USING (shingle) WHERE one.doc_id != other.doc_id GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
    WHERE 100 * common >= 90 * (one.n_shingles + other.n_shingles - common)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""

_WORDS_SQL = rf"regexp_extract_all({_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_HITS_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT *, least(len(words), 10) AS width FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)),
wanted AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
           AS passage
    FROM items WHERE width > 0
),
widths AS (SELECT DISTINCT width FROM items WHERE width > 0),
offered AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first_word,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, widths
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word
    FROM offered JOIN wanted USING (passage)
),
lengths AS (SELECT doc_id, len(words) AS n_words FROM texts)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM lengths LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""

URL_VERDICTS_SQL = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id, {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path"""
