-- The twenty most frequent words of each host.
WITH latest AS (
    SELECT * FROM crawl_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), texts AS (
    SELECT url, lower(regexp_extract(url, '://([^/:?#]*)', 1)) AS host,
        regexp_replace(
            html,
            '(?is)<!--.*?(-->|$)|<script[\s/>].*?(</script\s*>|$)|<style[\s/>].*?(</style\s*>|$)|<[^>]*>'
                || '|&([a-z][a-z0-9]*|#[0-9]+|#x[0-9a-f]+);',
            ' ',
            'g'
        ) AS text
    FROM latest WHERE http_status = 200 AND host <> ''
), counts AS (
    SELECT host, word, count(*) AS n, count(DISTINCT url) AS page_count
    FROM (SELECT url, host, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS word FROM texts)
    GROUP BY host, word
)
SELECT host, (row_number() OVER (PARTITION BY host ORDER BY n DESC, word))::INT AS place, word, n, page_count
FROM counts
QUALIFY place <= 20
