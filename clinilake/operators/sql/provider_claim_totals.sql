WITH sp AS (
    SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id, v.provider_id FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT spv.provider_id, c.billed_amount, c.allowed_amount, c.paid_amount, c.discount_amount,
           c.claim_status = 'Denied' AS is_denied
    FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
agg AS (
    SELECT provider_id,
           count(*) AS total_claims,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS billed_c,
           sum(CAST(round(allowed_amount * 100) AS HUGEINT)) AS allowed_c,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS paid_c,
           sum(CAST(round(discount_amount * 100) AS HUGEINT)) AS discount_c,
           count(*) FILTER (WHERE is_denied) AS denied_claims
    FROM sc GROUP BY provider_id
)
SELECT provider_id, total_claims,
       CAST(billed_c AS DOUBLE) / 100 AS total_billed,
       CAST(allowed_c AS DOUBLE) / 100 AS total_allowed,
       CAST(paid_c AS DOUBLE) / 100 AS total_paid,
       CAST(discount_c AS DOUBLE) / 100 AS total_discount,
       denied_claims
FROM agg
