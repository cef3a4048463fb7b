-- The commonest known word one edit from each unknown searched word.
WITH known AS (
    SELECT word, count(DISTINCT article_id) AS n
    FROM (SELECT article_id, unnest(regexp_extract_all(lower(body), '[\p{L}\p{N}]+')) AS word FROM articles)
    GROUP BY word
), strange AS (
    SELECT word, count(DISTINCT search_id) AS n
    FROM (
        SELECT search_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+')) AS word
        FROM searches
    ) ANTI JOIN known USING (word)
    GROUP BY word
), shortened AS (
    -- Each word whole (place 0) and without the letter at each place.
    SELECT *, if(place = 0, word, left(word, place - 1) || substr(word, place + 1)) AS rest
    FROM (
        SELECT *, unnest(generate_series(0, length(word))) AS place
        FROM (SELECT *, true AS is_known FROM known UNION ALL SELECT *, false FROM strange)
    )
)
SELECT a.word, a.n AS search_count, b.word AS suggestion, b.n AS article_count
FROM shortened a JOIN shortened b USING (rest)
WHERE NOT a.is_known AND b.is_known AND (a.place = b.place OR 0 IN (a.place, b.place))
QUALIFY row_number() OVER (PARTITION BY a.word ORDER BY b.n DESC, b.word) = 1
