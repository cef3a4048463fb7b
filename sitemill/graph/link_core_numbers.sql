-- Plain peeling: each step removes the nodes with at most k neighbours left, and k rises when there are none.
WITH RECURSIVE links AS (
    SELECT DISTINCT from_id AS src, to_id AS dst FROM article_links
    WHERE from_id <> to_id
        AND from_id IN (SELECT article_id FROM articles) AND to_id IN (SELECT article_id FROM articles)
), edges AS (
    FROM links UNION SELECT dst, src FROM links
), peeled AS (
    SELECT src, dst, 0::BIGINT AS k, true AS stays FROM edges
    UNION ALL
    SELECT src, dst, greatest(k, min(weaker) OVER ()), weaker > greatest(k, min(weaker) OVER ())
    FROM (
        SELECT *, least(count(*) OVER (PARTITION BY src), count(*) OVER (PARTITION BY dst)) AS weaker
        FROM peeled
        WHERE stays
    )
)
SELECT article_id, count(DISTINCT dst) AS degree, coalesce(max(k), 0)::INT AS core_number
FROM articles LEFT JOIN peeled ON src = article_id
GROUP BY article_id
