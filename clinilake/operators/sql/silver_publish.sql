WITH sp AS (
    SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
)
SELECT 'silver_providers' AS view_name, (SELECT count(*) FROM sp) AS row_count
UNION ALL SELECT 'silver_provider_roster', (SELECT count(*) FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id)
UNION ALL SELECT 'silver_patient_visits', (SELECT count(*) FROM spv)
UNION ALL SELECT 'silver_claims', (SELECT count(*) FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id)
UNION ALL SELECT 'silver_visit_claims', (
    SELECT count(*) FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id)
