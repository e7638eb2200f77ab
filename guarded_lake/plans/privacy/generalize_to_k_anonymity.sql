WITH RECURSIVE tried AS (
    SELECT id, birth_day, zip, gender AS true_gender, -1 AS release_level, CAST(NULL AS INTEGER) AS birth_from,
        CAST(NULL AS VARCHAR) AS zip_prefix, CAST(NULL AS VARCHAR) AS gender, false AS released
    FROM patients
    UNION ALL
    SELECT *, release_level = 5 OR count(*) OVER (PARTITION BY birth_from, zip_prefix, gender) >= 5
    FROM (
        SELECT id, birth_day, zip, true_gender, level_no AS release_level,
            CAST(year(birth_day) // width * width AS INTEGER) AS birth_from, nullif(left(zip, kept), '') AS zip_prefix,
            CASE WHEN level_no < 4 THEN true_gender END AS gender
        FROM tried
        JOIN (VALUES (0, 1, 5), (1, 5, 3), (2, 10, 2), (3, 20, 1), (4, 20, 0), (5, NULL, 0))
            AS levels(level_no, width, kept) ON level_no = tried.release_level + 1
        WHERE NOT released
    )
)
SELECT id, release_level, birth_from, zip_prefix, gender FROM tried WHERE released
