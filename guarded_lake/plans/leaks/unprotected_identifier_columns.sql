WITH filled AS (
    SELECT *, count(*) OVER (PARTITION BY column_name, cell) AS holders
    FROM (
        UNPIVOT (SELECT * EXCLUDE (id, run_date, birth_day, death_day) FROM patients)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    WHERE replace(cell, ' ', '') != ''
)
SELECT column_name, count(*) AS patients, count(*) FILTER (WHERE holders = 1) / count(*) AS unique_share,
    column_name IN ('ssn', 'first_name', 'last_name', 'birthdate', 'address', 'phone') AS is_sensitive,
    NOT is_sensitive AND unique_share >= 0.9 AS policy_gap
FROM filled
GROUP BY column_name
