-- The words with which other pages link to each target.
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
), ended AS (
    SELECT source_url, target_url, links.place AS opening, min(tokens.place) AS closing
    FROM links JOIN tokens ON url = source_url AND tokens.place > links.place
    WHERE target_url <> source_url AND regexp_full_match(token, '(?i)</a\s*>')
    GROUP BY ALL
), texts AS (
    SELECT source_url, target_url,
        string_agg(regexp_replace(token, '(?i)&([a-z][a-z0-9]*|#[0-9]+|#x[0-9a-f]+);', ' ', 'g'), ' ') AS text
    FROM ended JOIN tokens ON url = source_url AND place BETWEEN opening AND closing
    WHERE token NOT LIKE '<%'
    GROUP BY source_url, target_url, opening
)
SELECT target_url, word, count(*) AS link_count, count(DISTINCT source_url) AS source_count
FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}]+'))) AS word FROM texts)
GROUP BY target_url, word
