SELECT mart, count(run_date) AS delivered_rows, count(run_date) - count(record_key) AS rejected_rows,
    count(record_key) - kept AS repeated_rows, unlinked AS unlinked_rows, kept - unlinked AS counted_rows
FROM (
    SELECT 'condition_prevalence' AS mart, 'conditions' AS table_name, count(*) AS kept,
        count(*) FILTER (WHERE patient NOT IN (SELECT id FROM patients)) AS unlinked
    FROM conditions
    UNION ALL SELECT 'encounter_volume', 'encounters', count(*), 0 FROM encounters
    UNION ALL SELECT 'medication_trend', 'medications', count(*), 0 FROM medications
)
LEFT JOIN delivered_rows USING (table_name)
GROUP BY mart, kept, unlinked
