WITH parsed AS (
    SELECT *, nullif(regexp_extract(obs_value, '^ *([<>])', 1), '') AS bound,
        CASE WHEN regexp_full_match(obs_value, ' *[<>]? *-?\d+(\.\d+|,\d\d?)? *')
            THEN CAST(replace(trim(obs_value, '<> '), ',', '.') AS DOUBLE) END AS sent
    FROM observations WHERE category IS DISTINCT FROM 'note'
)
SELECT encounter, code, taken_at, CASE WHEN sent IS NOT NULL THEN bound END AS comparator,
    CASE units WHEN 'lb' THEN sent * 0.45359237 WHEN 'in' THEN sent * 2.54 WHEN '°F' THEN (sent - 32) / 1.8
        ELSE sent END AS standard_value,
    CASE units WHEN 'lb' THEN 'kg' WHEN 'in' THEN 'cm' WHEN '°F' THEN '°C' ELSE units END AS units,
    CASE
        WHEN sent IS NULL THEN 'no_number'
        WHEN bound IS NOT NULL THEN 'limit'
        WHEN parsed.units IN ('lb', 'in', '°F') THEN 'converted'
        WHEN reading IS NULL THEN 'reformatted'
        ELSE 'as_sent'
    END AS handling
FROM parsed
