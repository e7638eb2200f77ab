SELECT description, age_band, count(*) AS patient_count, count(DISTINCT patient) AS distinct_patients
FROM aged_conditions GROUP BY ALL
