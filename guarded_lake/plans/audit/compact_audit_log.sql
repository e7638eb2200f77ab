SELECT CAST(make_timestamp(epoch_us(logged_at)) AS DATE) AS log_day, count(*) AS line_count,
    min(line_no) AS first_line_no, max(line_no) AS last_line_no, CAST(sum(strlen(line_text)) AS BIGINT) AS text_bytes
FROM audit_lines LEFT JOIN audit_entries USING (line_no)
GROUP BY ALL
