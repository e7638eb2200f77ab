SELECT * FROM curated_patients
