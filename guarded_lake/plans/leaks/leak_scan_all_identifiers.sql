WITH owned AS (
    SELECT DISTINCT id, unnest(['ssn', 'phone']) AS kind, unnest([ssn, phone]) AS secret
    FROM raw_patients WHERE id IS NOT NULL
)
SELECT id, kind, count(*) AS leaking_rows, count(*) FILTER (WHERE patient != id) AS foreign_rows
FROM (
    SELECT DISTINCT id, kind, observations.*
    FROM owned JOIN observations ON contains(obs_value, secret)
    WHERE length(secret) >= 9 AND length(obs_value) >= 9
)
GROUP BY ALL
