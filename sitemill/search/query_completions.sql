-- The five most searched phrases for each beginning.
WITH phrased AS (
    SELECT DISTINCT *, array_to_string(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'), ' ') AS phrase
    FROM searches WHERE phrase <> ''
), shared AS (
    SELECT phrase, count(*) AS search_count FROM phrased
    GROUP BY phrase HAVING count(DISTINCT visitor_id) >= 2
), beginnings AS (
    SELECT left(phrase, unnest(generate_series(1, length(phrase)))) AS typed_text, * FROM shared
)
SELECT typed_text,
    (row_number() OVER (PARTITION BY typed_text ORDER BY search_count DESC, phrase))::INT AS place,
    phrase, search_count
FROM beginnings
QUALIFY place <= 5
