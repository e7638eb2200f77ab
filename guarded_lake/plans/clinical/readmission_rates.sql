SELECT organization, CAST(year(stop_day) AS INTEGER) AS discharge_year, count(*) AS stays,
    count(*) FILTER (WHERE readmitted) AS readmitted_stays, avg(CAST(readmitted AS INTEGER)) AS readmission_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM stays later WHERE later.patient = s.patient AND later.start_day - s.stop_day BETWEEN 1 AND 30
    ) AS readmitted
    FROM stays s
)
GROUP BY ALL
