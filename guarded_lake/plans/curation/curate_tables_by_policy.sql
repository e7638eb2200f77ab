WITH kept_customers AS (
    SELECT * FROM customer WHERE c_custkey IS NOT NULL AND c_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY c_name, c_nationkey, c_acctbal) = 1
), kept_events AS (
    SELECT DISTINCT * FROM events WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT 'customer' AS table_name, count(*) AS read_rows,
    count(*) FILTER (WHERE c_custkey IS NULL OR c_name IS NULL) AS rejected_rows,
    (SELECT count(*) FROM kept_customers) AS written_rows,
    (SELECT count(c_name) + count(c_acctbal) FROM kept_customers) AS encrypted_cells
FROM customer
UNION ALL
SELECT 'events', count(*), count(*) FILTER (WHERE event_id IS NULL OR ts IS NULL OR user_id IS NULL),
    (SELECT count(*) FROM kept_events), (SELECT count(ts) + count(user_id) + count(props) FROM kept_events)
FROM events
UNION ALL
SELECT 'lineitem', count(*), 0, (SELECT count(*) FROM (SELECT DISTINCT * FROM lineitem)), 0 FROM lineitem
