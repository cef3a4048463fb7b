-- The positions of each word in each article.
WITH texts AS (
    SELECT article_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS words FROM articles
), positioned AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM texts
)
SELECT word, article_id, count(*)::INT AS term_count, list(pos::INT ORDER BY pos) AS positions
FROM positioned
GROUP BY word, article_id
