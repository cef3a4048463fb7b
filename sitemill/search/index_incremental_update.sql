-- The index built afresh from the bodies after all edits.
WITH deciding AS (
    SELECT * FROM article_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) = 1
), bodies AS (
    SELECT article_id, body FROM articles ANTI JOIN deciding USING (article_id)
    UNION ALL
    SELECT article_id, body FROM deciding WHERE NOT is_delete
), texts AS (
    SELECT article_id, regexp_extract_all(lower(body), '[\p{L}\p{N}]+') AS words FROM bodies
), positioned AS (
    SELECT article_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS pos FROM texts
)
SELECT word, article_id, count(*)::INT AS term_count, list(pos::INT ORDER BY pos) AS positions
FROM positioned
GROUP BY word, article_id
