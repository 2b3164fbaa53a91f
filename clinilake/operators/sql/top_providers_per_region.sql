WITH vc AS (
    SELECT v.visit_id, p.provider_id, p.provider_name, p.specialty, v.region_id, r.network_tier,
           c.paid_amount, c.discount_amount
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
),
g AS (
    SELECT provider_id, provider_name, specialty, region_id,
           CASE network_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 ELSE 0 END AS tier_priority,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS paid_c,
           sum(CAST(round(discount_amount * 100) AS HUGEINT)) AS discount_c
    FROM vc GROUP BY ALL
),
mart AS (
    SELECT provider_id, provider_name, specialty, region_id, tier_priority,
           CAST(sign(paid_c * 1094 - discount_c * 100) * ((2 * abs(paid_c * 1094 - discount_c * 100) + 100) // 200) AS DOUBLE) / 100
               AS revenue_realized_in_cedis
    FROM g
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region_id
        ORDER BY revenue_realized_in_cedis DESC NULLS LAST, provider_id ASC NULLS LAST,
                 provider_name ASC NULLS LAST, specialty ASC NULLS LAST, tier_priority ASC NULLS LAST) AS rn
    FROM mart
)
SELECT region_id, CAST(rn AS INTEGER) AS rank, provider_id, provider_name, CAST(tier_priority AS INTEGER) AS tier_priority,
       revenue_realized_in_cedis
FROM ranked WHERE rn <= 5
