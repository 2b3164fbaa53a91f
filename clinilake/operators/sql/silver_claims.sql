WITH sp AS (
    SELECT p.provider_id, p.provider_name, p.specialty, p.region_id, r.region_name, r.network_tier
    FROM providers p
    LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id, v.provider_id, sp.provider_name, sp.specialty, sp.region_id,
           sp.region_name, sp.network_tier, v.visit_date
    FROM patient_visits v
    LEFT JOIN sp ON v.provider_id = sp.provider_id
)
SELECT c.claim_id, c.visit_id, spv.provider_id, spv.provider_name, spv.specialty, spv.region_id,
       spv.region_name, spv.network_tier, spv.visit_date, c.payer_name, c.billed_amount,
       c.allowed_amount, c.paid_amount, c.discount_amount, c.claim_status, c.claim_date,
       c.claim_status = 'Denied' AS is_denied,
       CAST(CAST(round(c.billed_amount * 100) AS BIGINT) - CAST(round(c.discount_amount * 100) AS BIGINT) AS DOUBLE) / 100
           AS net_expected_amount
FROM insurance_claims c
LEFT JOIN spv ON c.visit_id = spv.visit_id
