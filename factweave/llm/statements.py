"""DuckDB reference queries that the tests use to verify the output of some corpus jobs."""

WARC_CAPTURES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), marked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS error
FROM marked
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT id, count(*) AS size FROM shingles GROUP BY id
), links AS (
    SELECT src, dst
    FROM (
        SELECT a.id AS src, b.id AS dst, count(*) AS common
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id <> b.id GROUP BY ALL
    ) JOIN sizes a ON a.id = src JOIN sizes b ON b.id = dst
    WHERE 100 * common >= 80 * (a.size + b.size - common)
), reached AS (
    SELECT id, doc_id FROM texts
    UNION
    SELECT dst, doc_id FROM reached JOIN links ON id = src
)
SELECT doc_id, coalesce(size, 0) AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.id = texts.id) AS component_id,
       (SELECT count(*) FROM links WHERE src = texts.id) AS n_links
FROM texts LEFT JOIN sizes USING (id)
"""
