SELECT role_name, to_timestamp(300 * slot) AS window_start, count(*) FILTER (WHERE NOT allowed) AS denied_count,
    count(*) AS entry_count
FROM (SELECT *, epoch_us(logged_at) // 300000000 - unnest([0, 1]) AS slot FROM audit_entries)
GROUP BY role_name, slot
HAVING denied_count >= 5 AND 2 * denied_count >= entry_count
