WITH runs AS (
    SELECT run_date, try_cast(regexp_extract(run_date, '^\d{4}-\d\d-\d\d') AS DATE) AS run_day,
        lag(run_day) OVER (ORDER BY run_date) AS previous_day
    FROM (SELECT DISTINCT run_date FROM raw_observations)
), first_seen AS (
    SELECT min(run_date) AS run_date, try_cast(regexp_extract(taken_at, '^\d{4}-\d\d-\d\d') AS DATE) AS taken_day
    FROM valid_observations
    GROUP BY taken_at, patient, encounter, category, code, description, obs_value, units
)
SELECT run_date, count(*) AS new_rows, count(*) FILTER (WHERE taken_day < previous_day) AS late_rows,
    CAST(list_sort(list(run_day - taken_day))[(count(*) + 1) // 2] AS INTEGER) AS median_lag_days,
    CAST(max(run_day - taken_day) AS INTEGER) AS max_lag_days
FROM first_seen JOIN runs USING (run_date)
WHERE run_day - taken_day IS NOT NULL
GROUP BY run_date
