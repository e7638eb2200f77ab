WITH headers AS (
    SELECT *, lower(replace(regexp_extract(file_text, '^\x{FEFF}?([^\r\n]*)', 1), '"', '')) AS header_text,
        string_split(header_text, ',') AS found
    FROM measured_files JOIN table_rules ON filename = table_name || '.csv'
), compared AS (
    SELECT *, [name FOR name IN table_columns IF NOT list_contains(found, name)] AS lacking,
        [name FOR name IN found IF NOT list_contains(table_columns, name)] AS surplus
    FROM headers
)
SELECT file_id,
    CASE
        WHEN header_text IS NULL THEN 'unreadable'
        WHEN header_text = '' THEN 'empty'
        WHEN NOT list_has_all(found, required_columns) THEN 'missing_required'
        WHEN len(lacking) + len(surplus) > 0 THEN 'different_columns'
        WHEN found != table_columns THEN 'reordered'
        ELSE 'ok'
    END AS status,
    CASE WHEN header_text != '' THEN coalesce(array_to_string(lacking, ','), '') END AS missing_columns,
    CASE WHEN header_text != '' THEN coalesce(array_to_string(surplus, ','), '') END AS extra_columns
FROM compared
