WITH members AS (
    SELECT id, gender, zip, CAST(year(birth_day) // 10 * 10 AS INTEGER) AS birth_decade,
        count(*) OVER (PARTITION BY gender, zip, birth_decade) AS group_size
    FROM patients
), per_code AS (
    SELECT gender, zip, birth_decade, group_size, code, count(DISTINCT patient) AS sharing
    FROM members LEFT JOIN conditions ON patient = id GROUP BY ALL
)
SELECT gender, zip, birth_decade, group_size AS patients, count(code) AS distinct_codes,
    CAST(max(sharing) AS DOUBLE) / group_size AS top_code_share, group_size < 5 OR max(sharing) = group_size AS at_risk
FROM per_code GROUP BY gender, zip, birth_decade, group_size
