SELECT line_no, role_name, table_name,
    CASE
        WHEN allowed_tables IS NULL THEN 'unknown_role'
        WHEN table_columns IS NULL THEN 'unknown_table'
        WHEN NOT list_has_any(allowed_tables, ['*', table_name]) THEN 'table_denied'
        WHEN NOT can_view_phi AND list_has_any(column_names, sensitive_columns) THEN 'column_denied'
    END AS violation
FROM audit_entries LEFT JOIN role_grants USING (role_name) LEFT JOIN table_rules USING (table_name)
WHERE allowed AND violation IS NOT NULL
