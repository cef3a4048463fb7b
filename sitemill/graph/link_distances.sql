-- Breadth-first search from the most linked article, one row per level.
WITH RECURSIVE links AS (
    SELECT DISTINCT from_id AS src, to_id AS dst FROM article_links
    WHERE from_id <> to_id
        AND from_id IN (SELECT article_id FROM articles) AND to_id IN (SELECT article_id FROM articles)
), origin AS (
    SELECT article_id FROM articles LEFT JOIN links ON dst = article_id
    GROUP BY article_id ORDER BY count(src) DESC, article_id LIMIT 1
), levels AS (
    SELECT 0 AS hops, [article_id] AS frontier, [article_id] AS seen FROM origin
    UNION ALL
    SELECT hops + 1, onward, list_concat(seen, onward)
    FROM levels, (
        SELECT list(DISTINCT dst) AS onward FROM links
        WHERE list_contains(frontier, src) AND NOT list_contains(seen, dst)
    )
    WHERE len(onward) > 0
), reached AS (
    SELECT unnest(frontier) AS article_id, hops FROM levels
)
SELECT article_id, hops, (
    SELECT min(src) FROM links JOIN reached earlier ON earlier.article_id = src
    WHERE dst = articles.article_id AND earlier.hops = reached.hops - 1
) AS previous_id
FROM articles LEFT JOIN reached USING (article_id)
