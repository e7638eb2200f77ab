WITH unlinked AS (
    SELECT table_name, patient, cells, cells[list_position(table_columns, 'code')] AS row_code,
        min(run_date) AS first_run,
        array_to_string(list_transform(cells, lambda cell: coalesce(hex(cell), '-')), ',') AS spelled
    FROM delivered_rows JOIN table_rules USING (table_name)
    WHERE table_name NOT IN ('patients', 'encounters') AND cells[list_position(table_columns, 'encounter')] IS NULL
        AND patient IS NOT NULL AND row_code IS NOT NULL
    GROUP BY ALL
)
SELECT table_name, first_run AS run_date,
    sha256(outer_pad || unhex(sha256(inner_pad || encode(spelled)))) AS row_token,
    row_code AS code, cells[1] AS event_at, count(id) AS visits_that_day,
    CASE WHEN count(id) = 1 THEN any_value(id) END AS suggested_encounter
FROM unlinked u
JOIN sample_mac_keys ON key_name = 'token'
LEFT JOIN encounters e ON e.patient = u.patient AND CAST(e.start_day AS VARCHAR) = left(cells[1], 10)
GROUP BY table_name, first_run, row_token, row_code, cells
