SELECT description, count(*) AS prescription_count FROM medications GROUP BY ALL
