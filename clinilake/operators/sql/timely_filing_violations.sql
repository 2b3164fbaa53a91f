WITH c AS (SELECT DISTINCT * FROM insurance_claims WHERE visit_id IS NOT NULL AND claim_date IS NOT NULL),
v AS (SELECT DISTINCT visit_id, CAST(visit_date AS DATE) AS visit_date FROM patient_visits
      WHERE visit_id IS NOT NULL AND visit_date IS NOT NULL),
j AS (
    SELECT c.claim_id, c.visit_id, c.payer_name, v.visit_date, CAST(c.claim_date AS DATE) AS claim_date,
           CAST(CAST(c.claim_date AS DATE) - v.visit_date AS INTEGER) AS lag_days
    FROM c JOIN v ON c.visit_id = v.visit_id
)
SELECT * FROM j WHERE lag_days > 90
