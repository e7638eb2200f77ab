SELECT table_name, run_date,
    cells[coalesce(list_position(table_columns, 'id'), list_position(table_columns, 'encounter'))] AS record_ref,
    array_to_string([name FOR name IN required_columns IF cells[list_position(table_columns, name)] IS NULL], ',')
        AS missing_columns,
    'missing one of required fields: [''' || array_to_string(required_columns, ''', ''') || ''']' AS reject_reason
FROM delivered_rows JOIN table_rules USING (table_name)
WHERE record_key IS NULL
