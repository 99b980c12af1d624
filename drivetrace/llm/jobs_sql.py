"""Equivalent DuckDB queries for the jobs that can be expressed in SQL."""

from drivetrace.llm.jobs import BOILERPLATE_MAX_RATIO, BOILERPLATE_MIN_PAGES
from drivetrace.llm.web import (
    BLOCK_TAG_PATTERN,
    HTML_ENTITIES,
    HIDDEN_CONTENT_PATTERN,
    HOST_PATTERN,
    OTHER_TAG_PATTERN,
)

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW copies AS (PARTITION BY text)
"""

_DECODE_ENTITIES_SQL = "".join(
    f".replace('{entity}', chr({ord(character)}))"
    for entity, character in HTML_ENTITIES.items()
)

PAGES_WITHOUT_BOILERPLATE_SQL = rf"""
WITH visible AS (
    SELECT page_id, nullif(lower(regexp_extract(url, '{HOST_PATTERN}', 1)), '') AS host,
        html.regexp_replace('{HIDDEN_CONTENT_PATTERN}', '', 'g').regexp_replace('{BLOCK_TAG_PATTERN}', chr(10), 'g')
            .regexp_replace('{OTHER_TAG_PATTERN}', '', 'g'){_DECODE_ENTITIES_SQL}
            .regexp_replace('\n[ \t\r\n]+', chr(10), 'g').trim(E' \t\r\n') AS text
    FROM pages
), lines AS (
    SELECT page_id, host, line, line_no, trim(line, E' \t\r') AS trimmed
    FROM visible, unnest(string_split(text, chr(10))) WITH ORDINALITY AS own(line, line_no) WHERE text != ''
), boilerplate AS (
    SELECT host, trimmed, true AS dropped
    FROM lines JOIN (SELECT host, count(*) AS host_pages FROM visible GROUP BY host) USING (host)
    WHERE trimmed != '' GROUP BY host, trimmed, host_pages
    HAVING count(DISTINCT page_id) >= {BOILERPLATE_MIN_PAGES}
        AND count(DISTINCT page_id) / host_pages > {BOILERPLATE_MAX_RATIO}
), cleaned AS (
    SELECT page_id, string_agg(line, chr(10) ORDER BY line_no) FILTER (dropped IS NULL) AS rest,
        count(*) AS n_lines, count(dropped) AS n_dropped
    FROM lines LEFT JOIN boilerplate USING (host, trimmed) GROUP BY page_id
)
SELECT page_id, host, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
    coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM visible LEFT JOIN cleaned USING (page_id)
"""
