"""DuckDB reference queries that define the expected output of selected corpus jobs."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _window_dedup_ctes(width: int) -> str:
    """Build CTEs that read ``split`` (doc_id, items) and define ``kept``, the items outside any duplicate window."""
    return rf"""
    items AS (SELECT doc_id, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS place FROM split),
    windows AS (
        SELECT doc_id, place, list(item) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS content
        FROM items),
    later AS (
        SELECT doc_id, place FROM windows
        WHERE len(content) = {width} AND regexp_matches(array_to_string(content, ''), '{_WORD_PATTERN}')
        QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1),
    covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + {width})) AS place FROM later),
    kept AS (
        SELECT doc_id, list(item ORDER BY place) AS kept
        FROM items ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)"""


DEDUPLICATED_LINES = f"""
WITH split AS (SELECT *, string_split(text, chr(10)) AS items FROM documents), {_window_dedup_ctes(3)}
SELECT doc_id, if(text IS NULL, NULL, coalesce(array_to_string(kept, chr(10)), '')) AS text,
       lang, source, n_chars, coalesce(len(items), 0)::INT AS n_lines,
       (n_lines - coalesce(len(kept), 0))::INT AS n_removed
FROM split LEFT JOIN kept USING (doc_id)
"""

DEDUPLICATED_SUBSTRINGS = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS items FROM documents),
{_window_dedup_ctes(20)}
SELECT doc_id, len(items) AS n_words, n_words - coalesce(len(kept), 0) AS n_removed,
       sha256(coalesce(array_to_string(kept, ' '), '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(translate(text, '{_LETTERS}', '{_LETTERS.lower()}'), '{_WORD_PATTERN}') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM split WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
FROM documents
"""

ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(min(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda i:
           substr('{_LETTERS}234567', 1 + ('0b' || substr(bits, 5 * i + 1, 5))::INT, 1)), '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to, url
FROM payloads
"""
