-- Lines that hold three digits in a row.
WITH split AS (
    SELECT doc_id, regexp_split_to_array(text, '\r?\n') AS lines FROM documents
), numbered AS (
    SELECT doc_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text FROM split
)
SELECT *,
    len(regexp_extract_all(line_text, '[0-9]{3}'))::INT AS match_count,
    regexp_extract(line_text, '[0-9]{3}') AS first_match
FROM numbered
WHERE regexp_matches(line_text, '[0-9]{3}')
