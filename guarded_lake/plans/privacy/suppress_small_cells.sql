SELECT code, age_band, gender, count(DISTINCT patient) < 11 AS suppressed,
    CASE WHEN count(DISTINCT patient) >= 11 THEN count(DISTINCT patient) END AS distinct_patients
FROM aged_conditions GROUP BY code, age_band, gender
