SELECT mart,
    (SELECT max(run_date) FROM delivered_rows WHERE table_name NOT IN ('observations', 'procedures')) AS run_date,
    mart_rows, counted_rows
FROM (
    SELECT 'condition_prevalence' AS mart, count(DISTINCT (description, age_band)) AS mart_rows,
        count(*) AS counted_rows
    FROM aged_conditions
    UNION ALL
    SELECT 'encounter_volume', count(DISTINCT left(start_at, 7)), count(*) FROM encounters
    UNION ALL
    SELECT 'medication_trend', count(DISTINCT [description]), count(*) FROM medications
)
