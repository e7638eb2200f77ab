WITH offered AS (
    SELECT run_date, run_date = min(run_date) OVER (PARTITION BY record_key) AS is_new
    FROM (SELECT DISTINCT run_date, record_key FROM delivered_rows WHERE table_name = 'medications')
    WHERE record_key IS NOT NULL
)
SELECT *, CAST(sum(inserted_rows) OVER (ORDER BY run_date) AS BIGINT) AS table_rows
FROM (
    SELECT run_date, count(is_new) AS offered_rows, count(*) FILTER (WHERE is_new) AS inserted_rows,
        count(*) FILTER (WHERE NOT is_new) AS known_rows
    FROM (SELECT DISTINCT run_date FROM raw_medications) LEFT JOIN offered USING (run_date)
    GROUP BY run_date
)
