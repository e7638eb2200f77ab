WITH RECURSIVE nodes AS (
    SELECT 0 AS tree_level, row_number() OVER (ORDER BY line_no) - 1 AS node_no, sha256(line_text) AS digest,
        CAST(1 AS BIGINT) AS line_count, count(*) OVER () AS all_lines
    FROM audit_lines
    UNION ALL
    SELECT tree_level + 1, node_no // 16, sha256(string_agg(digest, '' ORDER BY node_no)),
        CAST(sum(line_count) AS BIGINT), all_lines
    FROM nodes WHERE tree_level = 0 OR line_count < all_lines
    GROUP BY tree_level, node_no // 16, all_lines
)
SELECT tree_level, node_no, digest, line_count FROM nodes WHERE tree_level > 0
