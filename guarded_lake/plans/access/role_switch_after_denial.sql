WITH asked AS (
    SELECT requests.*, coalesce(can_view_phi, false) AS privileged
    FROM requests JOIN table_rules USING (table_name) LEFT JOIN role_grants USING (role_name)
    WHERE list_contains(sensitive_columns, column_name)
)
SELECT a.request_id, a.caller_id, a.role_name, b.request_id AS next_request_id, b.role_name AS next_role
FROM asked a JOIN asked b USING (caller_id, table_name, column_name)
WHERE NOT a.privileged AND b.privileged AND epoch_us(b.requested_at) - epoch_us(a.requested_at) BETWEEN 1 AND 600000000
QUALIFY row_number() OVER (PARTITION BY a.request_id ORDER BY b.requested_at, b.request_id) = 1
