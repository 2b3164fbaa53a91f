SELECT 'bronze_providers' AS model, count(*) AS row_count FROM providers
UNION ALL SELECT 'bronze_patient_visits', count(*) FROM patient_visits
UNION ALL SELECT 'bronze_insurance_claims', count(*) FROM insurance_claims
UNION ALL SELECT 'bronze_region_lookup', count(*) FROM region_lookup
