WITH changes AS (
    SELECT *, [last_name, marital, address, city, zip, phone] AS details FROM curated_patients
    QUALIFY details IS DISTINCT FROM lag(details) OVER (PARTITION BY id ORDER BY run_date)
)
SELECT id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, run_date AS valid_from,
    lead(run_date) OVER in_order AS valid_to, last_name, marital, address, city, zip, phone
FROM changes
WINDOW in_order AS (PARTITION BY id ORDER BY run_date)
