WITH shapes(kind, shape) AS (
    VALUES ('ssn', '\b\d{3}-\d{2}-\d{4}\b'), ('phone', '\b\d{3}-\d{3}-\d{4}\b'), ('card', '\b\d{4}( \d{4}){3}\b'),
        ('ip', '\b\d{1,3}(\.\d{1,3}){3}\b'), ('email', '[\w.+-]+@[\w-]+(\.[\w-]+)+')
), all_cells AS (
    SELECT table_name, sensitive_columns, unnest(table_columns) AS column_name, unnest(cells) AS cell
    FROM delivered_rows JOIN table_rules USING (table_name)
)
SELECT table_name, column_name, kind, count(*) AS matching_rows, CAST(sum(found) AS BIGINT) AS match_count
FROM (SELECT *, len(regexp_extract_all(cell, shape)) AS found FROM all_cells, shapes)
WHERE found > 0 AND NOT list_contains(sensitive_columns, column_name)
GROUP BY ALL
