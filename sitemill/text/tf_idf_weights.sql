-- Term count times inverse document frequency.
WITH counts AS (
    SELECT doc_id, word, count(*) AS term_count, count(*) OVER (PARTITION BY word) AS doc_count
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM documents)
    GROUP BY doc_id, word
)
SELECT *, term_count * ln((SELECT count(*) FROM documents) / doc_count) AS tf_idf FROM counts
