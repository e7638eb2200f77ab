SELECT patient, encounter, code, start_at, best.taken_day AS reading_date, best.reading AS systolic
FROM (
    SELECT *, (
        SELECT max({'taken_day': taken_day, 'reading': reading}) FROM observations o
        WHERE o.patient = m.patient AND o.code = 'V02' AND reading IS NOT NULL
            AND m.start_day - taken_day BETWEEN 0 AND 365
    ) AS best
    FROM medications m
)
