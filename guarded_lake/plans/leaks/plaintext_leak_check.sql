SELECT *, leaking_cells = 0 AS column_passed, max(leaking_cells) OVER () = 0 AS gate_passed
FROM (
    SELECT run_date, column_name, count(cell) AS checked_cells, count(*) FILTER (WHERE leaks) AS leaking_cells
    FROM (
        SELECT *, EXISTS (SELECT 1 FROM known_values WHERE known_text != '' AND contains(cell, known_text)) AS leaks
        FROM sealed_cells
    )
    GROUP BY ALL
)
