SELECT id, deathdate, drivers, gender, marital, city, zip, run_date FROM sealed_patients ORDER BY id, run_date LIMIT 50
