-- Unordered pairs of words one or two positions apart.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM documents
), positioned AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM texts
), reaching AS (
    SELECT doc_id, word, pos + unnest([1, 2]) AS pos FROM positioned
)
SELECT least(a.word, b.word) AS word_a, greatest(a.word, b.word) AS word_b, count(*) AS n
FROM reaching a JOIN positioned b USING (doc_id, pos)
GROUP BY ALL
