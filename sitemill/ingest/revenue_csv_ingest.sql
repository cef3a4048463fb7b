-- The typed fields of each CSV line, or its first problem.
WITH split AS (
    SELECT *, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){5}') AS has_shape, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM revenue_lines WHERE raw_line NOT IN ('', 'entry_ref,host,earned_on,amount,memo')
), checked AS (
    SELECT *, CASE
        WHEN NOT has_shape THEN 'shape'
        WHEN '' IN (fields[1], fields[2]) THEN 'missing'
        WHEN NOT regexp_full_match(fields[3], '\d{4}-\d\d-\d\d') OR fields[3] LIKE '0000%'
            OR try_cast(fields[3] AS DATE) IS NULL THEN 'date'
        WHEN NOT regexp_full_match(fields[4], '-?\d{1,12}(\.\d\d?)?') THEN 'amount'
    END AS problem, if(problem IS NULL, fields, NULL) AS good
    FROM split
), parsed AS (
    SELECT line_id, file_name, received_at, problem, good[1] AS entry_ref, lower(good[2]) AS host,
        good[3]::DATE AS earned_on, good[4]::DECIMAL(18, 2) AS amount, nullif(good[5], '') AS memo
    FROM checked
)
SELECT * EXCLUDE (received_at) FROM parsed
