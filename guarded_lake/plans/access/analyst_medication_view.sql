SELECT * EXCLUDE (patient) FROM (SELECT DISTINCT * FROM valid_medications)
