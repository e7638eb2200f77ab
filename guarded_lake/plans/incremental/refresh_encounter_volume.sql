WITH runs AS (
    SELECT DISTINCT run_date AS after_run FROM raw_encounters
), rebuilt AS (
    SELECT after_run, id, arg_max(left(start_at, 7), run_date) AS month
    FROM runs JOIN curated_encounters ON run_date <= after_run GROUP BY ALL
), counts AS (
    SELECT after_run AS run_date, month, count(id) AS encounter_count
    FROM (SELECT * FROM runs, (SELECT DISTINCT month FROM rebuilt)) LEFT JOIN rebuilt USING (after_run, month)
    GROUP BY ALL
)
SELECT *, encounter_count - lag(encounter_count, 1, 0) OVER (PARTITION BY month ORDER BY run_date) AS count_change
FROM counts
QUALIFY count_change != 0
