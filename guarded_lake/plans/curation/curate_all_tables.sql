SELECT t.table_name, d.run_date, count(r.run_date) AS read_rows,
    count(r.run_date) - count(record_key) AS rejected_rows,
    count(record_key) - count(DISTINCT record_key) AS duplicate_rows,
    count(DISTINCT record_key) AS valid_rows, count(DISTINCT record_key) AS written_rows
FROM table_rules t
JOIN (SELECT DISTINCT run_date FROM delivered_rows) d ON true
LEFT JOIN delivered_rows r ON r.table_name = t.table_name AND r.run_date = d.run_date
GROUP BY t.table_name, d.run_date
