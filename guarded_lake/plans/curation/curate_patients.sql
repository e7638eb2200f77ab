SELECT run_date, * EXCLUDE (run_date),
    CAST(year(try_cast(regexp_extract(birthdate, '^\d{4}-\d\d-\d\d') AS DATE)) AS INTEGER) AS birth_year
FROM curated_patients
