-- Components, flooded from each node that has no lower neighbour.
WITH RECURSIVE links AS (
    SELECT DISTINCT from_id AS src, to_id AS dst FROM article_links
    WHERE from_id <> to_id
        AND from_id IN (SELECT article_id FROM articles) AND to_id IN (SELECT article_id FROM articles)
), edges AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), reached AS (
    SELECT article_id, article_id AS origin FROM articles
    WHERE article_id NOT IN (SELECT src FROM edges WHERE dst < src)
    UNION
    SELECT dst, origin FROM reached JOIN edges ON src = article_id WHERE dst > origin
)
SELECT article_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached
GROUP BY article_id
