-- Strong components, from all pairs of which one reaches the other.
WITH RECURSIVE links AS (
    SELECT DISTINCT from_id AS src, to_id AS dst FROM article_links
    WHERE from_id <> to_id
        AND from_id IN (SELECT article_id FROM articles) AND to_id IN (SELECT article_id FROM articles)
), reached AS (
    SELECT article_id AS origin, article_id FROM articles
    UNION
    SELECT origin, dst FROM reached JOIN links ON src = article_id
)
SELECT article_id, min(origin) AS component_id, count(*) AS component_size
FROM (FROM reached INTERSECT SELECT article_id, origin FROM reached)
GROUP BY article_id
