WITH inbox AS (
    SELECT *, string_split(lower(replace(regexp_extract(file_text, '^\x{FEFF}?([^\r\n]*)', 1), '"', '')), ',') AS found
    FROM measured_files WHERE area = 'inbox'
    QUALIFY file_id = min(file_id) OVER (PARTITION BY site_id, run_date, filename)
), expected AS (
    SELECT DISTINCT site_id, run_date, table_name || '.csv' AS filename, table_columns, required_columns
    FROM inbox, table_rules
), judged AS (
    SELECT *, coalesce(list_has_all(found, required_columns), false) AS usable,
        row_number() OVER (PARTITION BY site_id, filename, checksum) AS copy_no
    FROM expected LEFT JOIN inbox USING (site_id, run_date, filename)
)
SELECT site_id, count(DISTINCT run_date) AS bundles, count(*) - count(file_id) AS missing_files,
    count(file_id) FILTER (WHERE NOT usable) AS unusable_files,
    count(*) FILTER (WHERE usable AND found != table_columns) AS drifted_files,
    count(*) FILTER (WHERE copy_no > 1 AND row_count > 0) AS stale_files
FROM judged
GROUP BY site_id
