-- Each state in which an article has existed, with its period.
WITH states AS (
    SELECT article_id, NULL AS edit_id, NULL AS edited_at, [title, body] AS content FROM articles
    UNION
    SELECT article_id, edit_id, edited_at, if(is_delete, NULL, [title, body]) FROM article_edits
), changes AS (
    FROM states
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY article_id ORDER BY edited_at NULLS FIRST, edit_id)
)
SELECT article_id, (count(content) OVER in_order)::INT AS version_no, edit_id, content[1] AS title,
    content[2] AS body, edited_at AS valid_from, lead(edited_at) OVER in_order AS valid_to,
    CASE WHEN valid_to IS NULL THEN 'current' WHEN lead(content) OVER in_order IS NULL THEN 'deleted' ELSE 'replaced' END
        AS version_status
FROM changes
WINDOW in_order AS (PARTITION BY article_id ORDER BY edited_at NULLS FIRST, edit_id)
QUALIFY content IS NOT NULL
