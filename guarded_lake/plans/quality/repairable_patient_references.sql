SELECT table_name, ['unknown', 'repairable', 'ambiguous'][1 + least(lookalikes, 2)] AS verdict,
    count(DISTINCT patient) AS reference_count, count(*) AS row_count
FROM (
    SELECT table_name, patient,
        (SELECT count(*) FROM patients WHERE lower(trim(id, ' ')) = lower(trim(patient, ' '))) AS lookalikes
    FROM delivered_rows
    WHERE record_key IS NOT NULL AND patient NOT IN (SELECT id FROM patients)
)
GROUP BY ALL
