SELECT role_name, table_name,
    CASE
        WHEN NOT list_has_any(allowed_tables, ['*', table_name]) THEN 'none'
        WHEN can_view_phi THEN 'full'
        ELSE 'without_sensitive'
    END AS access_level,
    count(request_id) AS requests, count(DISTINCT caller_id) AS callers, max(requested_at) AS last_requested_at
FROM (SELECT * FROM role_grants, table_rules) LEFT JOIN requests USING (role_name, table_name)
GROUP BY ALL
