SELECT run_date, column_name, id,
    EXISTS (SELECT 1 FROM known_values WHERE known_text != '' AND contains(cell, known_text)) AS leaks
FROM sealed_cells
WHERE cell IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, column_name ORDER BY md5(column_name || '|' || id), id) <= 20
