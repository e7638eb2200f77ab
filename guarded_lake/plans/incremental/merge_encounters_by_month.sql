SELECT id, CAST(coalesce(year(start_day), 0) AS INTEGER) AS start_year,
    CAST(coalesce(month(start_day), 0) AS INTEGER) AS start_month, start_at, stop_at, total_cost, run_date
FROM encounters
