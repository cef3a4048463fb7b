-- The pairs of each node's neighbours that are neighbours themselves.
WITH links AS (
    SELECT DISTINCT from_id AS src, to_id AS dst FROM article_links
    WHERE from_id <> to_id
        AND from_id IN (SELECT article_id FROM articles) AND to_id IN (SELECT article_id FROM articles)
), edges AS (
    SELECT src, dst FROM links UNION SELECT dst, src FROM links
), closed AS (
    SELECT a.src FROM edges a
    JOIN edges b ON a.src = b.src AND a.dst < b.dst
    JOIN edges c ON c.src = a.dst AND c.dst = b.dst
), counts AS (
    SELECT article_id,
        (SELECT count(*) FROM edges WHERE src = article_id) AS degree,
        (SELECT count(*) FROM closed WHERE src = article_id) AS triangles
    FROM articles
)
SELECT *, if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering FROM counts
