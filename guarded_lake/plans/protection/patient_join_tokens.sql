SELECT sha256(outer_pad || unhex(sha256(inner_pad || encode(patient)))) AS patient_token,
    count(*) FILTER (WHERE table_name = 'patients') AS patient_rows,
    count(*) FILTER (WHERE table_name != 'patients') AS fact_rows
FROM delivered_rows JOIN sample_mac_keys ON key_name = 'token'
WHERE patient IS NOT NULL
GROUP BY ALL
