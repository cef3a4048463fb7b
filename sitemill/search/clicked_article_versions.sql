-- The latest edit before each click.
SELECT search_id, ts, clicked_id AS article_id, edit_id, CASE
    WHEN is_delete THEN 'deleted'
    WHEN edit_id IS NOT NULL THEN 'edited'
    WHEN clicked_id IN (SELECT article_id FROM articles) THEN 'original'
    ELSE 'unknown'
END AS state
FROM searches LEFT JOIN article_edits ON article_edits.article_id = clicked_id AND edited_at <= ts
WHERE clicked_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id ORDER BY edited_at DESC, edit_id DESC) = 1
