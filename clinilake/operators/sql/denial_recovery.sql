WITH b AS (SELECT DISTINCT * FROM insurance_claims WHERE visit_id IS NOT NULL),
d AS (
    SELECT payer_name, visit_id, min(CAST(claim_date AS DATE)) AS denied_on
    FROM b WHERE claim_status = 'Denied' AND claim_date IS NOT NULL GROUP BY payer_name, visit_id
),
p AS (
    SELECT visit_id, max(CAST(claim_date AS DATE)) AS last_paid_on
    FROM b WHERE claim_status IN ('Paid', 'Partially Paid') AND claim_date IS NOT NULL GROUP BY visit_id
),
g AS (
    SELECT d.payer_name, count(*) AS denied_visits,
           count(*) FILTER (WHERE p.last_paid_on >= d.denied_on) AS recovered_visits
    FROM d LEFT JOIN p ON d.visit_id = p.visit_id GROUP BY d.payer_name
)
SELECT payer_name, denied_visits, recovered_visits,
       CAST((2 * CAST(recovered_visits AS HUGEINT) * 10000 + denied_visits) // (2 * denied_visits) AS DOUBLE) / 10000 AS recovery_rate
FROM g
