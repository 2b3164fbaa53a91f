WITH vc AS (
    SELECT v.visit_id, v.region_id, r.region_name, c.payer_name,
           c.paid_amount, c.billed_amount, c.discount_amount
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
),
g AS (
    SELECT region_id, region_name, payer_name,
           count(DISTINCT visit_id) AS total_visits,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS billed_c,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS paid_c,
           sum(CAST(round(discount_amount * 100) AS HUGEINT)) AS discount_c
    FROM vc GROUP BY ALL
)
SELECT region_id, region_name, payer_name, total_visits,
       CAST(billed_c AS DOUBLE) / 100 AS total_billed,
       CAST(paid_c AS DOUBLE) / 100 AS total_paid,
       CAST(discount_c AS DOUBLE) / 100 AS total_discount,
       CAST(sign(paid_c * 1094 - discount_c * 100) * ((2 * abs(paid_c * 1094 - discount_c * 100) + 100) // 200) AS DOUBLE) / 100
           AS net_revenue
FROM g
