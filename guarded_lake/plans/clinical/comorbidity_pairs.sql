WITH diagnoses AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS with_code FROM (SELECT DISTINCT patient, code FROM conditions)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both,
    CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT patient) FROM diagnoses) / (a.with_code * b.with_code) AS lift
FROM diagnoses a JOIN diagnoses b ON a.patient = b.patient AND a.code < b.code
GROUP BY a.code, b.code, a.with_code, b.with_code
HAVING count(*) >= 11
