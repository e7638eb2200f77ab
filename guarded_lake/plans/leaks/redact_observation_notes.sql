SELECT encounter, taken_at,
    CASE WHEN length(upper(full_name)) >= 5 THEN replace(no_name, upper(full_name), '[NAME]') ELSE no_name END
        AS redacted_text
FROM (
    SELECT encounter, taken_at, first_name || ' ' || last_name AS full_name,
        regexp_replace(obs_value, '[\w.+-]+@[\w-]+(\.[\w-]+)+', '[EMAIL]', 'g') AS no_email,
        regexp_replace(no_email, '\b\d{4}( \d{4}){3}\b', '[CARD]', 'g') AS no_card,
        regexp_replace(no_card, '\b\d{3}-\d{2}-\d{4}\b', '[SSN]', 'g') AS no_ssn,
        regexp_replace(no_ssn, '\b\d{3}-\d{3}-\d{4}\b', '[PHONE]', 'g') AS no_phone,
        regexp_replace(no_phone, '\b\d{1,3}(\.\d{1,3}){3}\b', '[IP]', 'g') AS no_ip,
        CASE WHEN length(address) >= 5 THEN replace(no_ip, address, '[ADDRESS]') ELSE no_ip END AS no_address,
        CASE WHEN length(birthdate) >= 5 THEN replace(no_address, birthdate, '[DATE]') ELSE no_address END AS no_date,
        CASE WHEN length(full_name) >= 5 THEN replace(no_date, full_name, '[NAME]') ELSE no_date END AS no_name
    FROM observations LEFT JOIN patients ON id = patient
    WHERE category = 'note'
)
