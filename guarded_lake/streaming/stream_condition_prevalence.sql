SELECT description, age_band, count(*) AS patient_count FROM aged_conditions GROUP BY ALL
