WITH kept AS (
    SELECT 'encounters' AS table_name, patient FROM curated_encounters
    UNION ALL
    SELECT table_name, patient
    FROM (SELECT DISTINCT table_name, run_date, patient, record_key FROM delivered_rows)
    WHERE record_key IS NOT NULL AND table_name != 'encounters'
)
SELECT table_name, count(patient) AS rows_before, count(p.id) AS rows_erased, count(patient) - count(p.id) AS rows_after
FROM table_rules
LEFT JOIN kept USING (table_name)
LEFT JOIN patients p ON p.id = patient AND p.death_day < DATE '2025-01-01'
GROUP BY table_name
