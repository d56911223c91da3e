"""DuckDB SQL reference queries for the corpus plans, assuming unique, non-null ids.

The queries compare words as strings and enumerate all pairs, so they only suit small tables.
"""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(table: str, key: str, text: str, pattern: str) -> str:
    """Build a query for each ``word``, its 1-based ``place`` and its text's word count ``size``."""
    return f"""
    SELECT {key}, len(words) AS size, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM (SELECT {key}, regexp_extract_all({text}, '{pattern}') AS words FROM {table})
    """


def _windows(words: str, key: str, width: int | str) -> str:
    """Build a query for the ``words`` rows that start a full window, with its text as ``phrase``."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING
    ) AS phrase
    FROM {words} QUALIFY place + {width} - 1 <= size
    """


NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS ({_words("documents", "doc_id", _LOWERED, _WORD)}),
shingles AS (SELECT DISTINCT doc_id, phrase FROM ({_windows("words", "doc_id", "least(size, 5)")})),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized one JOIN sized other USING (phrase)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links USING (source)
),
components AS (SELECT doc_id, min(source) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id,
    count(*) OVER (PARTITION BY component_id) AS n_members, doc_id = component_id AS is_first
FROM components LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
held AS (
    SELECT *, if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) holder
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(holder = page_id, 'response', 'revisit') AS record_type, nullif(holder, page_id) AS refers_to
FROM held
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS ({_words("documents", "doc_id", _LOWERED, _TERM)}),
item_words AS (
    SELECT *, least(size, 13) AS width FROM ({_words("benchmark", "item_id", _LOWERED, _TERM)})
),
widened AS (SELECT * FROM words JOIN (SELECT DISTINCT width FROM item_words) ON width <= size),
sought AS (
    SELECT item_id::VARCHAR AS item_id, phrase FROM ({_windows("item_words", "item_id", "width")})
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
    FROM ({_windows("widened", "doc_id, width", "width")}) JOIN sought USING (phrase)
),
found AS (
    SELECT doc_id, count(DISTINCT hit) AS hits, list_sort(list_distinct(list(item_id))) AS named
    FROM hits GROUP BY doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_words, coalesce(hits, 0) AS n_hit,
    coalesce(len(named), 0) AS n_items,
    sha256(coalesce(array_to_string(named, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM words) USING (doc_id)
LEFT JOIN found USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH words AS ({_words("documents", "doc_id", "text", _WORD)}),
repeats AS (
    SELECT doc_id, place FROM ({_windows("words", "doc_id", 20)})
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1
),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(rest, '')) AS kept_sha256
FROM documents
LEFT JOIN (SELECT DISTINCT doc_id, size FROM words) USING (doc_id)
LEFT JOIN kept USING (doc_id)
"""
