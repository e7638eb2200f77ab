-- Table expressions that the jobs' SQL files share: valid rows, current records, audit entries and files.
WITH valid_patients AS (
    SELECT * FROM raw_patients
    WHERE id IS NOT NULL AND birthdate IS NOT NULL AND ssn IS NOT NULL
        AND first_name IS NOT NULL AND last_name IS NOT NULL
), valid_encounters AS (
    SELECT * FROM raw_encounters WHERE id IS NOT NULL AND patient IS NOT NULL AND start_at IS NOT NULL
), valid_conditions AS (
    SELECT * FROM raw_conditions WHERE patient IS NOT NULL AND encounter IS NOT NULL AND code IS NOT NULL
), valid_medications AS (
    SELECT * FROM raw_medications WHERE patient IS NOT NULL AND encounter IS NOT NULL AND code IS NOT NULL
), valid_observations AS (
    SELECT * FROM raw_observations WHERE patient IS NOT NULL AND encounter IS NOT NULL AND code IS NOT NULL
), valid_procedures AS (
    SELECT * FROM raw_procedures WHERE patient IS NOT NULL AND encounter IS NOT NULL AND code IS NOT NULL
), curated_patients AS (
    SELECT * FROM valid_patients
    QUALIFY row_number() OVER (
        PARTITION BY id, run_date
        ORDER BY birthdate, deathdate, ssn, drivers, first_name, last_name, gender, marital, address, city, zip, phone
    ) = 1
), curated_encounters AS (
    SELECT * FROM valid_encounters
    QUALIFY row_number() OVER (
        PARTITION BY id, run_date
        ORDER BY start_at, stop_at, patient, organization, provider, encounter_class, code, description, total_cost
    ) = 1
), patients AS (
    SELECT *,
        try_cast(regexp_extract(birthdate, '^\d{4}-\d\d-\d\d') AS DATE) AS birth_day,
        try_cast(regexp_extract(deathdate, '^\d{4}-\d\d-\d\d') AS DATE) AS death_day
    FROM curated_patients QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
), encounters AS (
    SELECT *,
        try_cast(regexp_extract(start_at, '^\d{4}-\d\d-\d\d') AS DATE) AS start_day,
        try_cast(regexp_extract(stop_at, '^\d{4}-\d\d-\d\d') AS DATE) AS stop_day,
        try_cast(regexp_extract(total_cost, '^-?\d+(\.\d+)?$') AS DOUBLE) AS cost
    FROM curated_encounters QUALIFY run_date = max(run_date) OVER (PARTITION BY id)
), stays AS (
    SELECT * FROM encounters WHERE lower(encounter_class) = 'inpatient' AND start_day <= stop_day
), conditions AS (
    SELECT DISTINCT * EXCLUDE (run_date), try_cast(regexp_extract(start_at, '^\d{4}-\d\d-\d\d') AS DATE) AS start_day
    FROM valid_conditions
), medications AS (
    SELECT DISTINCT * EXCLUDE (run_date),
        try_cast(regexp_extract(start_at, '^\d{4}-\d\d-\d\d') AS DATE) AS start_day,
        try_cast(regexp_extract(stop_at, '^\d{4}-\d\d-\d\d') AS DATE) AS stop_day,
        try_cast(regexp_extract(total_cost, '^-?\d+(\.\d+)?$') AS DOUBLE) AS cost
    FROM valid_medications
), observations AS (
    SELECT DISTINCT * EXCLUDE (run_date),
        try_cast(regexp_extract(taken_at, '^\d{4}-\d\d-\d\d') AS DATE) AS taken_day,
        try_cast(regexp_extract(obs_value, '^-?\d+(\.\d+)?$') AS DOUBLE) AS reading
    FROM valid_observations
), treatments AS (
    SELECT DISTINCT * EXCLUDE (run_date), try_cast(regexp_extract(total_cost, '^-?\d+(\.\d+)?$') AS DOUBLE) AS cost
    FROM valid_procedures
), aged_conditions AS (
    SELECT c.*, p.gender, CAST(floor((year(c.start_day) - year(p.birth_day)) / 10.0) * 10 AS INTEGER) AS age_band
    FROM conditions c JOIN patients p ON p.id = c.patient
), delivered_rows AS (
    -- Every raw row. record_key tells valid rows apart within a delivery, and is null for rejected ones.
    SELECT 'patients' AS table_name, run_date, id AS patient,
        CASE WHEN id || birthdate || ssn || first_name || last_name IS NOT NULL THEN [id] END AS record_key,
        [id, birthdate, deathdate, ssn, drivers, first_name, last_name, gender, marital, address, city, zip, phone]
            AS cells
    FROM raw_patients
    UNION ALL
    SELECT 'encounters', run_date, patient, CASE WHEN id || patient || start_at IS NOT NULL THEN [id] END,
        [id, start_at, stop_at, patient, organization, provider, encounter_class, code, description, total_cost]
    FROM raw_encounters
    UNION ALL
    SELECT table_name, run_date, patient, CASE WHEN patient || encounter || code IS NOT NULL THEN cells END, cells
    FROM (
        SELECT 'conditions' AS table_name, run_date, patient, encounter, code,
            [start_at, stop_at, patient, encounter, code, description] AS cells
        FROM raw_conditions
        UNION ALL
        SELECT 'medications', run_date, patient, encounter, code,
            [start_at, stop_at, patient, encounter, code, description, dispenses, total_cost]
        FROM raw_medications
        UNION ALL
        SELECT 'observations', run_date, patient, encounter, code,
            [taken_at, patient, encounter, category, code, description, obs_value, units]
        FROM raw_observations
        UNION ALL
        SELECT 'procedures', run_date, patient, encounter, code,
            [start_at, stop_at, patient, encounter, code, description, total_cost]
        FROM raw_procedures
    )
), table_rules AS (
    SELECT table_name, string_split(delivered, ' ') AS table_columns, string_split(needed, ' ') AS required_columns,
        string_split(hidden, ' ') AS sensitive_columns
    FROM (VALUES
        ('patients', 'id birthdate deathdate ssn drivers first_name last_name gender marital address city zip phone',
            'id birthdate ssn first_name last_name', 'ssn first_name last_name birthdate address phone'),
        ('encounters', 'id start_at stop_at patient organization provider encounter_class code description total_cost',
            'id patient start_at', 'patient'),
        ('conditions', 'start_at stop_at patient encounter code description', 'patient encounter code', 'patient'),
        ('medications', 'start_at stop_at patient encounter code description dispenses total_cost',
            'patient encounter code', 'patient'),
        ('observations', 'taken_at patient encounter category code description obs_value units',
            'patient encounter code', 'patient'),
        ('procedures', 'start_at stop_at patient encounter code description total_cost',
            'patient encounter code', 'patient')
    ) AS listed(table_name, delivered, needed, hidden)
), sealed_cells AS (
    SELECT id, run_date, unnest(['ssn', 'first_name', 'last_name', 'birthdate', 'address', 'phone']) AS column_name,
        unnest([ssn, first_name, last_name, birthdate, address, phone]) AS cell
    FROM sealed_patients
), requests AS (
    SELECT DISTINCT * FROM access_requests
), audit_entries AS (
    SELECT * FROM (
        SELECT line_no, json_extract_string(body, '$.role') AS role_name,
            json_extract_string(body, '$.table') AS table_name,
            json_extract_string(body, '$.columns[*]') AS column_names,
            json_extract_string(body, '$.allowed') = 'true' AS allowed,
            try_cast(regexp_extract(
                json_extract_string(body, '$.timestamp'), '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)$'
            ) AS TIMESTAMPTZ) AS logged_at
        FROM (SELECT line_no, CASE WHEN json_valid(line_text) THEN line_text END AS body FROM audit_lines)
        WHERE json_type(body, '$.role') = 'VARCHAR' AND json_type(body, '$.table') = 'VARCHAR'
            AND json_type(body, '$.columns') = 'ARRAY' AND json_type(body, '$.allowed') = 'BOOLEAN'
            AND list_has_all(['VARCHAR', 'NULL'], json_type(body, '$.columns[*]'))
    ) WHERE logged_at IS NOT NULL
), measured_files AS (
    -- Lines are counted on the bytes' hex pairs, since not every file is text.
    SELECT * EXCLUDE (hex_pairs), try(decode(file_bytes)) AS file_text, md5(file_bytes) AS checksum,
        len(regexp_extract_all(hex_pairs, '0D 0A |0D |0A '))
            - CAST(regexp_matches(hex_pairs, '(^|0D |0A )$') AS BIGINT) AS row_count
    FROM (SELECT *, regexp_replace(hex(file_bytes), '(..)', '\1 ', 'g') AS hex_pairs FROM bundle_files)
), sample_mac_keys AS (
    -- The inner and outer HMAC blocks of the sample tables' keys.
    SELECT key_name,
        unhex(string_agg(printf('%02x', xor(key_byte, 54)), '' ORDER BY place)) AS inner_pad,
        unhex(string_agg(printf('%02x', xor(key_byte, 92)), '' ORDER BY place)) AS outer_pad
    FROM (
        SELECT key_name, place, CAST('0x' || substr(rpad(key_hex, 128, '0'), 2 * place + 1, 2) AS INTEGER) AS key_byte
        FROM (VALUES
            ('token', hex('test token key')),
            ('retired', left(sha256('test key one'), 32)),
            ('current', left(sha256('test key two'), 32))
        ) AS phrases(key_name, key_hex), range(64) AS places(place)
    )
    GROUP BY key_name
)
