SELECT *, min(run_date) OVER (PARTITION BY id) AS first_run_date
FROM curated_patients
QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
