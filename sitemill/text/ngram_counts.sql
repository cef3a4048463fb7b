-- Sequences of two and three words, with the probability of the last word.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM documents
), positioned AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM texts
), runs AS (
    SELECT word AS a, lead(word) OVER text AS b, lead(word, 2) OVER text AS c
    FROM positioned WINDOW text AS (PARTITION BY doc_id ORDER BY pos)
), sequences AS (
    SELECT 2 AS ngram_size, a AS context, b AS word FROM runs WHERE b IS NOT NULL
    UNION ALL
    SELECT 3, a || ' ' || b, c FROM runs WHERE c IS NOT NULL
)
SELECT context || ' ' || word AS ngram, ngram_size, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY context) AS relative_frequency
FROM sequences
GROUP BY context, word, ngram_size
