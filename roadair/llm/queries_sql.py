"""Brute-force reference implementations of the `queries` that can be expressed in DuckDB SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"


def _shingles_sql(width: str) -> str:
    """Build a SQL expression that lists all shingles of length `width` in the `words` column."""
    starts = f"range(1, len(words) - {width} + 2)"
    return f"[array_to_string(words[i : i + {width} - 1], ' ') FOR i IN {starts}]"


BENCHMARK_OVERLAP = f"""
    WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS width FROM benchmark),
    windows AS (SELECT item_id, width, unnest({_shingles_sql("width")}) AS run FROM items WHERE width > 0),
    stretches AS (
        SELECT doc_id, unnest(runs) AS run, generate_subscripts(runs, 1) AS start
        FROM (SELECT doc_id, {_shingles_sql("width")} AS runs
            FROM docs, (SELECT DISTINCT width FROM windows))),
    hits AS (
        SELECT doc_id, count(DISTINCT word) AS n, list_sort(list_distinct(list(item))) AS items
        FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
            FROM stretches JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit,
        coalesce(len(items), 0) AS n_items,
        sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

NEAR_COPIES = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, if(width > 0, list_distinct({_shingles_sql("width")}), []) AS shingles
        FROM (SELECT doc_id, {_WHITESPACE_WORDS} AS words, least(len(words), 5) AS width FROM documents)),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(origin, doc_id) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT origin, other FROM reached JOIN links USING (doc_id))
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT origin, min(doc_id) AS component_id FROM reached GROUP BY origin)
        ON origin = doc_id"""
