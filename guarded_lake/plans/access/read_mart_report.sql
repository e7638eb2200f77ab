SELECT
    CAST(row_number() OVER (ORDER BY count(*) DESC, run_date DESC, description NULLS LAST) AS INTEGER) AS report_rank,
    run_date, description, count(*) AS prescription_count
FROM (SELECT DISTINCT * FROM valid_medications)
GROUP BY run_date, description
QUALIFY report_rank <= 200
