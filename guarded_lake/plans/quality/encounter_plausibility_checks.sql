SELECT * FROM (
    SELECT e.id, unnest([
        CASE WHEN start_day IS NULL THEN 'bad_start' END,
        CASE WHEN stop_at IS NOT NULL AND stop_day IS NULL THEN 'bad_stop' END,
        CASE WHEN stop_day < start_day THEN 'stop_before_start' END,
        CASE WHEN total_cost IS NOT NULL AND coalesce(cost, -1) < 0 THEN 'bad_cost' END,
        CASE WHEN start_day < birth_day THEN 'before_birth' END,
        CASE WHEN start_day > death_day THEN 'after_death' END
    ]) AS failed_rule
    FROM encounters e LEFT JOIN patients p ON p.id = e.patient
) WHERE failed_rule IS NOT NULL
