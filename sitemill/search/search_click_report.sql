-- Searches, visitors and clicks of each phrase.
WITH phrased AS (
    SELECT DISTINCT *, array_to_string(regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+'), ' ') AS phrase
    FROM searches WHERE phrase <> ''
), demand AS (
    SELECT phrase, count(*) AS search_count, count(DISTINCT visitor_id) AS visitors,
        count(clicked_id) / count(*) AS click_rate
    FROM phrased GROUP BY phrase
), favourites AS (
    SELECT phrase, clicked_id FROM phrased WHERE clicked_id IS NOT NULL
    GROUP BY phrase, clicked_id
    QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY count(*) DESC, clicked_id) = 1
)
SELECT demand.*, clicked_id AS top_article_id, title AS top_title
FROM demand LEFT JOIN favourites USING (phrase) LEFT JOIN articles ON article_id = clicked_id
