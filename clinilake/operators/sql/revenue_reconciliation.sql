WITH vc AS (
    SELECT c.paid_amount
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
),
sc AS (
    SELECT c.paid_amount
    FROM insurance_claims c
    LEFT JOIN (
        SELECT v.visit_id FROM patient_visits v
        LEFT JOIN (SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id) sp
          ON v.provider_id = sp.provider_id
    ) spv ON c.visit_id = spv.visit_id
),
t AS (
    SELECT 'bronze_insurance_claims' AS source, sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p FROM insurance_claims
    UNION ALL SELECT 'gold_provider_revenue', sum(CAST(round(paid_amount * 100) AS HUGEINT)) FROM vc
    UNION ALL SELECT 'gold_region_revenue', sum(CAST(round(paid_amount * 100) AS HUGEINT)) FROM vc
    UNION ALL SELECT 'gold_region_monthly', sum(CAST(round(paid_amount * 100) AS HUGEINT)) FROM sc
)
SELECT source, CAST(p AS DOUBLE) / 100 AS total_paid,
       p = (SELECT p FROM t WHERE source = 'bronze_insurance_claims') AS agrees
FROM t
