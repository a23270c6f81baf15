WITH trigrams AS (
    SELECT doc_id, lag(word, 2) OVER in_text AS a, lag(word) OVER in_text AS b, word AS c, position
    FROM (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM document_words
    )
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
), in_other_documents AS (
    SELECT doc_id, position,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n,
           count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY c, doc_id) AS c,
           count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY b, c, doc_id) AS bc,
           count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY a, b, c, doc_id) AS abc
    FROM trigrams
), scored AS (
    SELECT doc_id,
           CASE WHEN abc > 0 THEN abc / lag(bc) OVER in_text
                WHEN bc > 0 THEN bc / lag(c) OVER in_text
                ELSE (c + 1) / (n + 1) END AS ratio,
           least(position, 3) - CASE WHEN abc > 0 THEN 3 WHEN bc > 0 THEN 2 ELSE 1 END AS backoffs
    FROM in_other_documents
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY position)
)
SELECT doc_id, count(ratio) AS n_words,
       coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
       exp(-log_score / nullif(n_words, 0)) AS perplexity,
       CAST(coalesce(sum(backoffs), 0) AS BIGINT) AS n_backoffs
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
