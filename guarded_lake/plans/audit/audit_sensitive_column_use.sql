SELECT CAST(make_timestamp(epoch_us(logged_at)) AS DATE) AS log_day, role_name, table_name, column_name,
    count(*) FILTER (WHERE allowed) AS allowed_count, count(*) FILTER (WHERE NOT allowed) AS denied_count
FROM audit_entries
JOIN (SELECT table_name, unnest(sensitive_columns) AS column_name FROM table_rules) USING (table_name)
WHERE list_contains(column_names, column_name)
GROUP BY ALL
