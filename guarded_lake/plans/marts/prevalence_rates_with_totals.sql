WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY age_group) AS population
    FROM (
        SELECT id, unnest([
            coalesce(CAST(CAST(floor((2025 - year(birth_day)) / 10.0) * 10 AS INTEGER) AS VARCHAR), 'unknown'), 'all'
        ]) AS age_group
        FROM patients
    )
)
SELECT code, age_group, count(DISTINCT id) AS affected, population,
    CAST(count(DISTINCT id) AS DOUBLE) / population AS prevalence
FROM conditions JOIN members ON id = patient
GROUP BY code, age_group, population
