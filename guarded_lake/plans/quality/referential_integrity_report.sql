WITH checked AS (
    SELECT 'conditions' AS table_name, patient, encounter FROM conditions
    UNION ALL SELECT 'medications', patient, encounter FROM medications
    UNION ALL SELECT 'observations', patient, encounter FROM observations
    UNION ALL SELECT 'procedures', patient, encounter FROM treatments
)
SELECT table_name, count(c.patient) AS checked_rows, count(c.patient) - count(p.id) AS unknown_patient,
    count(c.patient) - count(e.id) AS unknown_encounter,
    count(*) FILTER (WHERE e.patient != c.patient) AS patient_mismatch,
    count(*) FILTER (WHERE e.patient = p.id) AS sound_rows
FROM table_rules
LEFT JOIN checked c USING (table_name)
LEFT JOIN patients p ON p.id = c.patient
LEFT JOIN encounters e ON e.id = c.encounter
WHERE table_name NOT IN ('patients', 'encounters')
GROUP BY table_name
