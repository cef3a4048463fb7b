-- The ten best articles of each standing query by BM25.
WITH texts AS (
    SELECT article_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS words FROM articles
), positioned AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM texts
), lengths AS (
    SELECT article_id, count(*) AS size, count(*) OVER () AS bodies, avg(count(*)) OVER () AS mean_size
    FROM positioned GROUP BY article_id
), counts AS (
    SELECT article_id, word, count(*) AS t, count(*) OVER (PARTITION BY word) AS d
    FROM positioned GROUP BY article_id, word
), terms AS (
    SELECT DISTINCT query_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS word
    FROM saved_queries
), scores AS (
    SELECT query_id, article_id, sum(
        ln(1 + (bodies - d + 0.5) / (d + 0.5)) * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * size / mean_size))
    ) AS score
    FROM terms JOIN counts USING (word) JOIN lengths USING (article_id)
    GROUP BY ALL
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, article_id))::INT AS place,
    article_id, score
FROM scores
QUALIFY place <= 10
