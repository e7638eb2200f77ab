WITH described AS (
    SELECT table_name, cells[list_position(table_columns, 'code')] AS code,
        cells[list_position(table_columns, 'description')] AS description
    FROM delivered_rows JOIN table_rules USING (table_name)
    WHERE record_key IS NOT NULL AND code IS NOT NULL
), usual AS (
    SELECT table_name, code, first(description ORDER BY uses DESC, description) AS usual_description
    FROM (SELECT *, count(*) AS uses FROM described WHERE description IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
)
SELECT table_name, code, usual_description, count(DISTINCT description) AS spellings, count(*) AS row_count,
    count(*) - count(*) FILTER (WHERE description = usual_description) AS deviating_rows
FROM described LEFT JOIN usual USING (table_name, code)
GROUP BY ALL
HAVING deviating_rows > 0
