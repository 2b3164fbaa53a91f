WITH sp AS (
    SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_status FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
vc AS (
    SELECT CASE r.network_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 ELSE 0 END AS tier_priority
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
)
SELECT 'bronze_patient_visits' AS model, 'visit_type' AS column_name, visit_type AS value, count(*) AS n_rows
FROM patient_visits
WHERE visit_type IS NOT NULL AND visit_type NOT IN ('New Patient', 'Follow-Up', 'Annual Physical', 'Urgent Care', 'Telehealth')
GROUP BY visit_type
UNION ALL
SELECT 'bronze_patient_visits', 'visit_status', visit_status, count(*)
FROM patient_visits
WHERE visit_status IS NOT NULL AND visit_status NOT IN ('Completed', 'No-Show', 'Cancelled')
GROUP BY visit_status
UNION ALL
SELECT 'bronze_insurance_claims', 'payer_name', payer_name, count(*)
FROM insurance_claims
WHERE payer_name IS NOT NULL
  AND payer_name NOT IN ('Aetna', 'BlueCross BlueShield', 'UnitedHealthcare', 'Cigna', 'Medicare', 'Medicaid')
GROUP BY payer_name
UNION ALL
SELECT 'bronze_insurance_claims', 'claim_status', claim_status, count(*)
FROM insurance_claims
WHERE claim_status IS NOT NULL AND claim_status NOT IN ('Paid', 'Pending', 'Denied', 'Partially Paid')
GROUP BY claim_status
UNION ALL
SELECT 'bronze_region_lookup', 'network_tier', network_tier, count(*)
FROM region_lookup
WHERE network_tier IS NOT NULL AND network_tier NOT IN ('Tier 1', 'Tier 2', 'Tier 3')
GROUP BY network_tier
UNION ALL
SELECT 'silver_patient_visits', 'visit_status', visit_status, count(*)
FROM spv
WHERE visit_status IS NOT NULL AND visit_status NOT IN ('Completed', 'No-Show', 'Cancelled')
GROUP BY visit_status
UNION ALL
SELECT 'gold_provider_revenue', 'tier_priority', CAST(tier_priority AS VARCHAR), count(*)
FROM vc WHERE tier_priority NOT IN (0, 1, 2, 3) GROUP BY tier_priority
UNION ALL
SELECT 'gold_region_revenue', 'tier_priority', CAST(tier_priority AS VARCHAR), count(*)
FROM vc WHERE tier_priority NOT IN (0, 1, 2, 3) GROUP BY tier_priority
