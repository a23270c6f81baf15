WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, position, line,
           translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position FROM split)
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines
    WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id <> keeper) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY position) FILTER (doc_id = coalesce(keeper, doc_id)), ''
       )) AS kept_sha256
FROM lines LEFT JOIN repeated USING (key)
GROUP BY doc_id
