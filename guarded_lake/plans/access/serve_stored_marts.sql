WITH marts AS (
    SELECT 'medication_trend' AS report_name, 'medications' AS source, count(*) AS mart_rows, sum(n) AS counted
    FROM (SELECT count(*) AS n FROM medications GROUP BY description)
    UNION ALL
    SELECT 'condition_cases', 'conditions', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM conditions WHERE start_day IS NOT NULL GROUP BY code, left(start_at, 7))
    UNION ALL
    SELECT 'procedure_volume', 'procedures', count(*), sum(n)
    FROM (SELECT count(*) AS n FROM (SELECT DISTINCT * EXCLUDE run_date FROM valid_procedures) GROUP BY code)
    UNION ALL
    SELECT unnest(['no_such_report', '../curated/patients']), NULL, NULL, NULL
)
SELECT role_name, report_name,
    CASE
        WHEN source IS NULL THEN 'unknown_report'
        WHEN list_has_any(allowed_tables, ['*', source]) THEN 'allowed'
        ELSE 'table_denied'
    END AS outcome,
    CASE WHEN outcome = 'allowed' THEN mart_rows END AS mart_rows,
    CASE WHEN outcome = 'allowed' THEN CAST(coalesce(counted, 0) AS BIGINT) END AS counted_rows
FROM role_grants, marts
