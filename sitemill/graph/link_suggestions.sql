-- Each article's five best non-neighbours, from all paths of two edges.
WITH links AS (
    SELECT DISTINCT from_id AS src, to_id AS dst FROM article_links
    WHERE from_id <> to_id
        AND from_id IN (SELECT article_id FROM articles) AND to_id IN (SELECT article_id FROM articles)
), edges AS (
    SELECT src, dst, count(*) OVER (PARTITION BY src) AS degree FROM (FROM links UNION SELECT dst, src FROM links)
), scored AS (
    SELECT a.dst AS article_id, b.dst AS suggested_id, count(*) AS shared_neighbours, sum(1 / a.degree) AS score
    FROM edges AS a JOIN edges AS b ON a.src = b.src AND a.dst <> b.dst
    GROUP BY ALL
)
SELECT article_id,
    (row_number() OVER (PARTITION BY article_id ORDER BY round(score, 9) DESC, suggested_id))::INT AS place,
    suggested_id, shared_neighbours, score
FROM scored ANTI JOIN edges ON src = article_id AND dst = suggested_id
QUALIFY place <= 5
