WITH keyed AS (
    SELECT table_name, cells[1] AS id, run_date, record_key IS NULL AS rejected
    FROM delivered_rows WHERE table_name IN ('patients', 'encounters') AND cells[1] IS NOT NULL
), rejects AS (
    SELECT table_name, id, count(*) AS rejected_rows, max(run_date) AS last_rejected_run
    FROM keyed WHERE rejected GROUP BY ALL
)
SELECT table_name, id, rejected_rows, last_rejected_run,
    min(run_date) FILTER (WHERE run_date > last_rejected_run) AS recovered_run,
    CASE WHEN max(run_date) > last_rejected_run THEN 'recovered' WHEN count(run_date) > 0 THEN 'older_version'
        ELSE 'open' END AS status
FROM rejects LEFT JOIN (SELECT * FROM keyed WHERE NOT rejected) USING (table_name, id)
GROUP BY table_name, id, rejected_rows, last_rejected_run
