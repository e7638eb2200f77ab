SELECT encounter, code, start_at,
    CASE WHEN EXISTS (SELECT 1 FROM valid_encounters e WHERE e.id = t.encounter AND e.patient = t.patient)
        THEN 'linked' ELSE 'waiting' END AS status
FROM treatments t
