-- Articles with all words of a standing query, and where they form the phrase.
WITH bodies AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
    FROM (SELECT article_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS words FROM articles)
), queries AS (
    SELECT query_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT query_id, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words FROM saved_queries)
), hits AS (
    SELECT *, count(*) OVER (PARTITION BY query_id, article_id, pos - place) = size AS in_phrase
    FROM queries JOIN bodies USING (word)
)
SELECT query_id, article_id,
    (count(*) FILTER (in_phrase AND place = 1))::INT AS phrase_count,
    (min(pos - place) FILTER (in_phrase))::INT AS first_position
FROM hits
GROUP BY query_id, article_id, size
HAVING count(DISTINCT place) = size
