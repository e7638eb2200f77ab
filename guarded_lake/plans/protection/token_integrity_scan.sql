WITH decoded AS (
    SELECT *, hex(try(from_base64(translate(cell, '-_', '+/')))) AS token_hex FROM sealed_cells
)
SELECT run_date, column_name,
    CASE
        WHEN cell IS NULL THEN 'null'
        WHEN key_name IS NOT NULL THEN key_name || '_key'
        WHEN starts_with(cell, 'gAAAA') THEN 'unverified'
        ELSE 'plaintext'
    END AS cell_state,
    count(*) AS cells
FROM decoded
LEFT JOIN sample_mac_keys ON key_name != 'token'
    AND lower(right(token_hex, 64)) = sha256(outer_pad || unhex(sha256(inner_pad || unhex(left(token_hex, -64)))))
GROUP BY ALL
