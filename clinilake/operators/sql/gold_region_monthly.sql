WITH sp AS (
    SELECT p.provider_id, p.region_id, r.region_name, r.network_tier
    FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id, sp.region_id, sp.region_name, sp.network_tier, v.visit_date
    FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT c.visit_id, spv.region_id, spv.region_name, spv.network_tier, spv.visit_date,
           c.billed_amount, c.allowed_amount, c.paid_amount, c.discount_amount,
           c.claim_status = 'Denied' AS is_denied
    FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
g AS (
    SELECT region_id, region_name, network_tier,
           CAST(date_trunc('month', CAST(visit_date AS DATE)) AS DATE) AS revenue_month,
           count(DISTINCT visit_id) AS visit_count,
           count(*) AS claim_count,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b,
           sum(CAST(round(allowed_amount * 100) AS HUGEINT)) AS a,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p,
           sum(CAST(round(discount_amount * 100) AS HUGEINT)) AS d,
           count(*) FILTER (WHERE is_denied) AS denied_claims
    FROM sc GROUP BY ALL
)
SELECT region_id, region_name, network_tier, revenue_month, visit_count, claim_count,
       CAST(b AS DOUBLE) / 100 AS total_billed,
       CAST(a AS DOUBLE) / 100 AS total_allowed,
       CAST(p AS DOUBLE) / 100 AS total_paid,
       CAST(d AS DOUBLE) / 100 AS total_discount,
       denied_claims,
       CASE WHEN b = 0 THEN 0.0
            WHEN b IS NULL OR p IS NULL THEN NULL
            ELSE CAST(sign(p) * sign(b) * ((2 * abs(p) * 10000 + abs(b)) // (2 * abs(b))) AS DOUBLE) / 10000 END
           AS collection_rate
FROM g
ORDER BY revenue_month NULLS LAST, region_name NULLS LAST
