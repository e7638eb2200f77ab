SELECT request_id, outcome = 'allowed' AS allowed, outcome,
    CASE
        WHEN column_name IS NOT NULL THEN column_name
        WHEN outcome = 'allowed' THEN array_to_string(
            [name FOR name IN table_columns IF can_view_phi OR NOT list_contains(sensitive_columns, name)], ','
        ) || ',run_date'
        ELSE ''
    END AS logged_columns
FROM (
    SELECT *,
        CASE
            WHEN allowed_tables IS NULL THEN 'unknown_role'
            WHEN table_columns IS NULL THEN 'unknown_table'
            WHEN NOT list_has_any(allowed_tables, ['*', table_name]) THEN 'table_denied'
            WHEN column_name != 'run_date' AND NOT list_contains(table_columns, column_name) THEN 'unknown_column'
            WHEN list_contains(sensitive_columns, column_name) AND NOT can_view_phi THEN 'column_denied'
            ELSE 'allowed'
        END AS outcome
    FROM requests LEFT JOIN role_grants USING (role_name) LEFT JOIN table_rules USING (table_name)
)
