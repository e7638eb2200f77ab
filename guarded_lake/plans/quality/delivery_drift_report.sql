WITH counts AS (
    SELECT table_name, column_name, run_date, count(*) AS row_count,
        count(*) FILTER (WHERE cell IS NULL OR replace(cell, ' ', '') = '') AS lacking
    FROM (
        SELECT table_name, run_date, unnest(table_columns) AS column_name, unnest(cells) AS cell
        FROM delivered_rows JOIN table_rules USING (table_name)
    )
    GROUP BY ALL
), compared AS (
    SELECT c.table_name, c.column_name, c.run_date, c.row_count, c.lacking / c.row_count AS missing_share,
        sum(e.lacking) / sum(e.row_count) AS earlier_share, sum(e.row_count) AS earlier_rows,
        (c.lacking + sum(e.lacking)) / (c.row_count + sum(e.row_count)) AS pooled
    FROM counts c
    LEFT JOIN counts e ON e.table_name = c.table_name AND e.column_name = c.column_name AND e.run_date < c.run_date
    GROUP BY c.table_name, c.column_name, c.run_date, c.row_count, c.lacking
)
SELECT * EXCLUDE (earlier_rows, pooled),
    earlier_share IS NOT NULL AND abs(missing_share - earlier_share)
        >= greatest(0.01, 4 * sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / earlier_rows))) AS drifted
FROM compared
