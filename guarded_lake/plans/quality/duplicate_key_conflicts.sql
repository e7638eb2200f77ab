SELECT table_name, run_date, id, copies, len(variants) AS versions,
    coalesce(array_to_string([
        name FOR name IN table_columns
        IF len(list_distinct([[one[list_position(table_columns, name)]] FOR one IN variants])) > 1
    ], ','), '') AS differing_columns
FROM (
    SELECT table_name, run_date, record_key[1] AS id, count(*) AS copies, list(DISTINCT cells) AS variants
    FROM delivered_rows
    WHERE table_name IN ('patients', 'encounters') AND record_key IS NOT NULL
    GROUP BY ALL
) JOIN table_rules USING (table_name)
WHERE copies > 1
