-- Pages with links to missing pages.
WITH latest AS (
    SELECT * FROM crawl_fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), pages AS (
    -- A token is a comment, a script, a tag, or text.
    SELECT url, regexp_extract_all(
        html,
        '(?is)<!--.*?(-->|$)|<script[\s/>].*?(</script\s*>|$)|</?[a-z](=\s*"[^"]*"|=\s*''[^'']*''|[^>])*>?|[^<]+|<'
    ) AS tokens
    FROM latest WHERE http_status = 200
), tokens AS (
    SELECT url, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM pages
), attributes AS (
    SELECT *, [
        written FOR written IN regexp_extract_all(token, '[^\s/=]+\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)')
        IF regexp_matches(written, '(?i)^href\s*=')
    ][1] AS attribute
    FROM tokens WHERE regexp_full_match(token, '(?is)<a[\s/].*>')
), links AS (
    SELECT url AS source_url, place,
        split_part(replace(regexp_extract(attribute, '(?s)^[^=]*=\s*["''](.*).', 1), '&amp;', '&'), '#', 1) AS href,
        regexp_replace(regexp_extract(url, '^[^:/?#]+://[^/?#]*'), '://.*@', '://') AS origin,
        if(href LIKE '/%' AND href NOT LIKE '//%', origin, '') || href AS target_url
    FROM attributes
    WHERE regexp_matches(target_url, '^https?://')
)
SELECT source_url, count(*) AS target_count, count(*) - count(fetch_id) AS unfetched_count,
    list(target_url ORDER BY target_url) FILTER (http_status IN (404, 410)) AS broken_urls
FROM (SELECT DISTINCT source_url, target_url FROM links) LEFT JOIN latest ON url = target_url
GROUP BY source_url
HAVING len(broken_urls) > 0
