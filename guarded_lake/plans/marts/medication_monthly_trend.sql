WITH monthly AS (
    SELECT description, left(start_at, 7) AS month, year(start_day) * 12 + month(start_day) AS month_no, count(*) AS n
    FROM medications WHERE start_day IS NOT NULL GROUP BY ALL
)
SELECT m.description, m.month, m.n AS prescription_count, m.n - coalesce(earlier.n, 0) AS count_change,
    CAST(rank() OVER (PARTITION BY m.month ORDER BY m.n DESC) AS INTEGER) AS month_rank
FROM monthly m
LEFT JOIN monthly earlier
    ON earlier.description IS NOT DISTINCT FROM m.description AND earlier.month_no = m.month_no - 1
