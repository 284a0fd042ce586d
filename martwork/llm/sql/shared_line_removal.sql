WITH split AS (
    SELECT doc_id, string_split(COALESCE(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), shared AS (
    SELECT line_key, MAX(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING COUNT(DISTINCT doc_id) >= 3
), judged AS (
    SELECT doc_id, line, position, COALESCE(doc_id <> keeper, FALSE) AS is_dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, COUNT(*) AS n_lines, COUNT(*) FILTER (is_dropped) AS n_dropped,
       sha256(COALESCE(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
