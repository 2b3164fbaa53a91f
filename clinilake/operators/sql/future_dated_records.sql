WITH sp AS (
    SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id, v.visit_date FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT c.claim_id, c.claim_date FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
svc AS (
    SELECT c.claim_id, c.claim_date
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
)
SELECT 'bronze_patient_visits' AS model, 'visit_date' AS column_name, visit_id AS record_id, CAST(visit_date AS DATE) AS date_value
FROM patient_visits WHERE CAST(visit_date AS DATE) > DATE '2026-01-01'
UNION ALL
SELECT 'silver_patient_visits', 'visit_date', visit_id, CAST(visit_date AS DATE)
FROM spv WHERE CAST(visit_date AS DATE) > DATE '2026-01-01'
UNION ALL
SELECT 'bronze_insurance_claims', 'claim_date', claim_id, CAST(claim_date AS DATE)
FROM insurance_claims WHERE CAST(claim_date AS DATE) > DATE '2026-01-01'
UNION ALL
SELECT 'silver_claims', 'claim_date', claim_id, CAST(claim_date AS DATE)
FROM sc WHERE CAST(claim_date AS DATE) > DATE '2026-01-01'
UNION ALL
SELECT 'silver_visit_claims', 'claim_date', claim_id, CAST(claim_date AS DATE)
FROM svc WHERE CAST(claim_date AS DATE) > DATE '2026-01-01'
