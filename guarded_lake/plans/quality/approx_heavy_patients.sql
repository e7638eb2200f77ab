SELECT table_name, patient, count(*) AS row_estimate,
    CAST(sum(count(*)) OVER (PARTITION BY table_name) AS BIGINT) AS table_rows
FROM delivered_rows
WHERE table_name != 'patients' AND patient IS NOT NULL
GROUP BY table_name, patient
QUALIFY 200 * row_estimate >= table_rows
