-- DuckDB measures edits in bytes, so each pair is first respelled with one byte per character.
WITH named AS (
    SELECT id, birth_day, lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')) AS full_name FROM patients
), pairs AS (
    SELECT a.id AS id_a, b.id AS id_b, regexp_extract_all(a.full_name, '(?s).') AS letters_a,
        regexp_extract_all(b.full_name, '(?s).') AS letters_b, list_distinct(letters_a || letters_b) AS alphabet
    FROM named a JOIN named b ON a.birth_day = b.birth_day AND a.id < b.id
)
SELECT id_a, id_b, CAST(levenshtein(spelled_a, spelled_b) AS INTEGER) AS name_distance
FROM (
    SELECT id_a, id_b,
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_a], '') AS spelled_a,
        array_to_string([chr(list_position(alphabet, letter)) FOR letter IN letters_b], '') AS spelled_b
    FROM pairs
)
WHERE name_distance <= 2
