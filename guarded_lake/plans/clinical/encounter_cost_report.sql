SELECT organization, lower(encounter_class) AS encounter_class, count(*) AS encounter_count,
    coalesce(sum(e.cost), 0) AS encounter_cost, coalesce(sum(m.cost), 0) AS medication_cost,
    coalesce(sum(t.cost), 0) AS procedure_cost
FROM encounters e
LEFT JOIN (SELECT encounter, sum(cost) AS cost FROM medications GROUP BY encounter) m ON m.encounter = e.id
LEFT JOIN (SELECT encounter, sum(cost) AS cost FROM treatments GROUP BY encounter) t ON t.encounter = e.id
GROUP BY ALL
