SELECT DISTINCT * EXCLUDE (run_date) FROM valid_observations
