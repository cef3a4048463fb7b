-- Adjacent words that are at least four times as frequent as chance.
WITH texts AS (
    SELECT doc_id, lang, regexp_extract_all(lower(text), '[\p{L}\p{N}]+') AS words FROM documents
), positioned AS (
    SELECT doc_id, lang, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM texts
), pairs AS (
    SELECT a.lang, a.word AS first_word, b.word AS second_word, count(*) AS n
    FROM positioned a JOIN positioned b ON a.doc_id = b.doc_id AND a.pos + 1 = b.pos
    GROUP BY ALL
), margins AS (
    SELECT *,
        sum(n) OVER (PARTITION BY lang) AS total,
        sum(n) OVER (PARTITION BY lang, first_word) AS as_first,
        sum(n) OVER (PARTITION BY lang, second_word) AS as_second
    FROM pairs
)
SELECT lang, first_word, second_word, n, log2(n * total / (as_first * as_second)) AS pmi
FROM margins
WHERE n >= 5 AND n * total >= 4 * as_first * as_second
