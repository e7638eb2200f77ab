WITH paused AS (
    SELECT *, epoch_us(requested_at) - lag(epoch_us(requested_at)) OVER (PARTITION BY caller_id ORDER BY requested_at)
        AS pause
    FROM requests WHERE caller_id IS NOT NULL
), numbered AS (
    SELECT *,
        count(*) FILTER (WHERE pause > 900000000) OVER (PARTITION BY caller_id ORDER BY requested_at) AS session_no
    FROM paused
)
SELECT caller_id, min(requested_at) AS session_start, max(requested_at) AS session_end, count(*) AS requests,
    count(DISTINCT role_name) AS role_count, count(DISTINCT table_name) AS table_count
FROM numbered GROUP BY caller_id, session_no
