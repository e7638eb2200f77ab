SELECT left(start_at, 7) AS month, count(*) AS encounter_count FROM encounters GROUP BY ALL
