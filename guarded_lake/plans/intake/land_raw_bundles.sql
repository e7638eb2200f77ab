WITH inbox AS (
    SELECT * FROM measured_files WHERE area = 'inbox'
    QUALIFY file_id = min(file_id) OVER (PARTITION BY site_id, run_date, filename)
), expected AS (
    SELECT DISTINCT site_id, run_date, table_name || '.csv' AS filename FROM inbox, table_rules
)
SELECT site_id, run_date, filename,
    CASE WHEN file_id IS NULL THEN 'missing' WHEN file_text IS NULL THEN 'unreadable' ELSE 'loaded' END AS status,
    CASE WHEN file_text IS NOT NULL THEN row_count END AS row_count,
    CASE WHEN file_text IS NOT NULL THEN checksum END AS checksum,
    count(file_text) OVER (PARTITION BY site_id, run_date) > 0 AS bundle_landed
FROM expected LEFT JOIN inbox USING (site_id, run_date, filename)
