SELECT DISTINCT run_date, * EXCLUDE (run_date) FROM valid_observations
