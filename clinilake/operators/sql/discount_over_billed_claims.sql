WITH spv AS (
    SELECT v.visit_id, v.provider_id
    FROM patient_visits v
    LEFT JOIN (SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id) sp
      ON v.provider_id = sp.provider_id
)
SELECT c.claim_id, c.visit_id, spv.provider_id, c.billed_amount, c.discount_amount,
       CAST(CAST(round(c.billed_amount * 100) AS BIGINT) - CAST(round(c.discount_amount * 100) AS BIGINT) AS DOUBLE) / 100
           AS net_expected_amount
FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
WHERE c.billed_amount < c.discount_amount
