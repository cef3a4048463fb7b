-- The articles that exist after all edits.
WITH deciding AS (
    SELECT * FROM article_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT article_id, site_id, topic,
    if(edit_id IS NULL, articles.title, deciding.title) AS title,
    if(edit_id IS NULL, articles.body, deciding.body) AS body,
    edit_id, edited_at
FROM articles FULL JOIN deciding USING (article_id)
WHERE is_delete IS NOT TRUE
