SELECT encounter_token, patient_token,
    start_day - CAST(1 + CAST('0x' || left(patient_token, 8) AS BIGINT) % 365 AS INTEGER) AS shifted_date,
    CAST(CASE WHEN age IS NOT NULL THEN least(greatest(age, 0), 90) // 10 * 10 END AS INTEGER) AS age_band,
    gender, left(zip, 3) AS zip3, encounter_class
FROM (
    SELECT sha256(outer_pad || unhex(sha256(inner_pad || encode(e.id)))) AS encounter_token,
        sha256(outer_pad || unhex(sha256(inner_pad || encode(p.id)))) AS patient_token,
        start_day, year(start_day) - year(birth_day) AS age, gender, zip, encounter_class
    FROM encounters e JOIN patients p ON p.id = e.patient JOIN sample_mac_keys ON key_name = 'token'
)
