SELECT 'providers' AS table_name, count(*) AS row_count FROM providers
UNION ALL SELECT 'patient_visits', count(*) FROM patient_visits
UNION ALL SELECT 'insurance_claims', count(*) FROM insurance_claims
