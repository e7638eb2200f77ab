SELECT id, first_name, last_name,
    (SELECT count(*) FROM encounters WHERE patient = p.id) AS encounter_count,
    (SELECT max(start_day) FROM encounters WHERE patient = p.id) AS last_visit,
    (SELECT count(DISTINCT code) FROM conditions WHERE patient = p.id AND stop_at IS NULL) AS open_conditions,
    (SELECT count(DISTINCT code) FROM medications WHERE patient = p.id AND stop_at IS NULL) AS open_medications,
    (
        SELECT first(reading ORDER BY taken_at DESC, reading DESC) FROM observations
        WHERE patient = p.id AND code = 'V01' AND taken_day IS NOT NULL AND reading IS NOT NULL
    ) AS heart_rate
FROM patients p
