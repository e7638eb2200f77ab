SELECT table_name, column_name, count(run_date) AS row_count, count(run_date) - count(cell) AS null_count,
    count(*) FILTER (WHERE replace(cell, ' ', '') = '') AS blank_count, count(DISTINCT cell) AS distinct_count,
    CAST(min(length(cell)) AS INTEGER) AS min_length, CAST(max(length(cell)) AS INTEGER) AS max_length
FROM (SELECT table_name, unnest(table_columns) AS column_name FROM table_rules)
LEFT JOIN (
    SELECT table_name, run_date, unnest(table_columns) AS column_name, unnest(cells) AS cell
    FROM delivered_rows JOIN table_rules USING (table_name)
) USING (table_name, column_name)
GROUP BY ALL
