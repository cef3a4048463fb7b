-- The five most searched phrases of each sliding hour.
WITH phrased AS (
    SELECT DISTINCT *, array_to_string(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'), ' ') AS phrase
    FROM searches WHERE phrase <> ''
), windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start, phrase
    FROM phrased
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, phrase))::INT AS place,
    phrase, count(*) AS search_count
FROM windowed
GROUP BY window_start, phrase
HAVING count(*) >= 2
QUALIFY place <= 5
