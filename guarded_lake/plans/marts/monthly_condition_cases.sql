SELECT code, month, count(*) AS cases, count(DISTINCT patient) AS patients,
    count(DISTINCT patient) FILTER (WHERE start_day = first_day) AS new_patients
FROM (
    SELECT *, left(start_at, 7) AS month, min(start_day) OVER (PARTITION BY code, patient) AS first_day
    FROM conditions WHERE start_day IS NOT NULL
)
GROUP BY ALL
