SELECT line_no, row_number() OVER (ORDER BY line_no DESC) AS recency_rank, * EXCLUDE (line_no) FROM audit_entries
