SELECT DISTINCT IF(encounter IS NULL, 'admitted', 'kept') AS row_state, run_date, * EXCLUDE (run_date)
FROM raw_observations WHERE patient IS NOT NULL AND code IS NOT NULL
UNION ALL
SELECT 'quarantined', run_date, * EXCLUDE (run_date) FROM raw_observations WHERE patient IS NULL OR code IS NULL
