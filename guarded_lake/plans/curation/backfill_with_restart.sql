WITH runs AS (
    SELECT run_date,
        CASE WHEN row_number() OVER (ORDER BY run_date) <= count(*) OVER () // 2 THEN 1 ELSE 2 END AS finished_by
    FROM (SELECT run_date FROM raw_conditions UNION SELECT run_date FROM raw_procedures)
)
SELECT table_name, run_date, finished_by, count(DISTINCT record_key) AS curated_rows,
    count(cells) - count(record_key) AS rejected_rows
FROM (SELECT *, unnest(['conditions', 'procedures']) AS table_name FROM runs)
LEFT JOIN delivered_rows USING (table_name, run_date)
GROUP BY ALL
