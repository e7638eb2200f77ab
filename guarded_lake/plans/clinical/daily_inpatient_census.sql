SELECT organization, census_day, count(*) AS stays, count(DISTINCT patient) AS patients
FROM stays
JOIN (SELECT DATE '2023-01-01' + CAST(n AS INTEGER) AS census_day FROM range(1096) AS numbers(n))
    ON start_day <= census_day AND census_day < stop_day
GROUP BY ALL
