-- Every cell as text, with its rank among the values of its own type.
WITH ranked AS (
    SELECT logged_at::DATE AS logged_day, {
        'rank': dense_rank() OVER (ORDER BY [COLUMNS(*)]),
        'text': IF(
            typeof(COLUMNS(*)) = 'TIMESTAMP',
            strftime(try_cast(COLUMNS(*)::VARCHAR AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'),
            COLUMNS(*)::VARCHAR
        )
    }
    FROM edge_requests
), counts AS (
    SELECT logged_day, column_name, cell.rank, cell.text, count(*) AS n
    FROM (UNPIVOT ranked ON COLUMNS(* EXCLUDE logged_day) INTO NAME column_name VALUE cell)
    GROUP BY ALL
), shares AS (
    SELECT logged_day, column_name, rank, n / sum(n) OVER (PARTITION BY logged_day, column_name) AS share
    FROM counts
), drifts AS (
    SELECT logged_day, column_name, sum(abs(coalesce(now.share, 0) - coalesce(earlier.share, 0))) / 2 AS drift
    FROM shares AS now
    FULL JOIN (SELECT * REPLACE (logged_day + 1 AS logged_day) FROM shares) AS earlier
        USING (logged_day, column_name, rank)
    GROUP BY ALL
    HAVING count(earlier.share) > 0
)
SELECT logged_day, column_name, sum(n)::BIGINT AS row_count,
    sum(IF(text IS NULL, n, 0))::BIGINT AS null_count, count(text) AS distinct_count,
    arg_min(text, rank) AS min_value, arg_max(text, rank) AS max_value,
    first(text ORDER BY text IS NULL, n DESC, rank) AS top_value, max(IF(text IS NULL, 0, n)) AS top_count,
    any_value(drift) AS drift
FROM counts LEFT JOIN drifts USING (logged_day, column_name)
GROUP BY logged_day, column_name
