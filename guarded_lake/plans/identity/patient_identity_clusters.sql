WITH RECURSIVE held AS (
    SELECT id, unnest([
        CASE WHEN length(ssn_digits) = 9 AND ssn_digits != '000000000' THEN ['ssn', ssn_digits] END,
        CASE WHEN trim(drivers, ' ') != '' THEN ['licence', drivers] END,
        CASE WHEN length(phone_digits) = 10 THEN ['phone', phone_digits, birthdate] END
    ]) AS identifier
    FROM (
        SELECT *, regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn_digits,
            regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits
        FROM patients
    )
), links AS (
    SELECT a.id AS one, b.id AS other FROM held a JOIN held b USING (identifier) WHERE a.id != b.id
), reached AS (
    SELECT id, id AS member FROM patients
    UNION
    SELECT id, other FROM reached JOIN links ON one = member
)
SELECT id, min(member) AS master_id, count(*) AS cluster_size FROM reached GROUP BY id
