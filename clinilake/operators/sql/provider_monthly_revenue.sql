WITH sp AS (SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id),
spv AS (
    SELECT v.visit_id, v.provider_id, v.visit_date FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT c.visit_id, spv.provider_id, spv.visit_date, c.billed_amount, c.paid_amount
    FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
g AS (
    SELECT provider_id, CAST(date_trunc('month', CAST(visit_date AS DATE)) AS DATE) AS visit_month,
           count(*) AS claim_count, count(DISTINCT visit_id) AS visit_count,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p
    FROM sc GROUP BY ALL
)
SELECT provider_id, visit_month, claim_count, visit_count,
       CAST(b AS DOUBLE) / 100 AS total_billed,
       CAST(p AS DOUBLE) / 100 AS total_paid,
       CASE WHEN b = 0 THEN 0.0
            WHEN b IS NULL OR p IS NULL THEN NULL
            ELSE CAST(sign(p) * sign(b) * ((2 * abs(p) * 10000 + abs(b)) // (2 * abs(b))) AS DOUBLE) / 10000 END
           AS collection_rate
FROM g
