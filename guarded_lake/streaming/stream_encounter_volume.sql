SELECT left(start_at, 7) AS month, lower(encounter_class) AS encounter_class, count(*) AS encounter_count
FROM encounters GROUP BY ALL
