WITH periods AS (
    SELECT patient, code, start_day, coalesce(stop_day, DATE '2025-12-31') AS end_day
    FROM medications WHERE start_day <= end_day
), openings AS (
    SELECT DISTINCT patient, code, start_day AS episode_start FROM periods p
    WHERE NOT EXISTS (
        SELECT 1 FROM periods earlier
        WHERE earlier.patient = p.patient AND earlier.code = p.code
            AND earlier.start_day < p.start_day AND p.start_day - earlier.end_day <= 30
    )
)
SELECT p.patient, p.code, episode_start, max(end_day) AS episode_end, count(*) AS prescriptions
FROM periods p ASOF JOIN openings o ON o.patient = p.patient AND o.code = p.code AND p.start_day >= o.episode_start
GROUP BY ALL
