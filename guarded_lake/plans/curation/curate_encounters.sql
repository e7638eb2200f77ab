SELECT run_date, * EXCLUDE (run_date) FROM curated_encounters
