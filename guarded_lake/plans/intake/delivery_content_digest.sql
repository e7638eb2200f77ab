SELECT table_name, run_date, count(*) AS row_count,
    CAST(sum(CAST('0x' || left(md5(row_text), 8) AS BIGINT)) AS VARCHAR) AS content_digest
FROM (SELECT *, array_to_string([coalesce(cell, '') FOR cell IN cells], '|') AS row_text FROM delivered_rows)
GROUP BY ALL
