-- Each query's ten tightest passages, found by trying every start.
WITH terms AS (
    SELECT query_id, unnest(words) AS word, len(words) AS query_length
    FROM (SELECT *, list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS words FROM saved_queries)
), bodies AS (
    SELECT article_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS words FROM articles
), tokens AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS position, len(words) AS length
    FROM bodies
), starts AS (
    SELECT query_id, article_id, position AS start, count(*) OVER (PARTITION BY query_id, article_id) / length AS density
    FROM tokens JOIN terms USING (word)
), passages AS (
    SELECT query_id, wanted.article_id, start, density, max(position) AS finish
    FROM (FROM starts JOIN terms USING (query_id)) AS wanted
    ASOF JOIN tokens ON tokens.article_id = wanted.article_id AND tokens.word = wanted.word AND start <= position
    GROUP BY ALL
    HAVING count(*) = max(query_length)
), shortest AS (
    FROM passages QUALIFY row_number() OVER (PARTITION BY query_id, article_id ORDER BY finish - start, start) = 1
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY finish - start, density DESC, article_id) AS place
    FROM shortest QUALIFY place <= 10
)
SELECT query_id, place::INT AS place, article_id, start::INT AS first_position, finish::INT AS last_position,
    density, array_to_string(words[greatest(start - 4, 1) : finish + 6], ' ') AS snippet
FROM ranked JOIN bodies USING (article_id)
