SELECT claim_id, visit_id, payer_name, billed_amount, CAST(claim_date AS DATE) AS claim_date,
       CAST(DATE '2026-01-01' - CAST(claim_date AS DATE) AS INTEGER) AS age_days
FROM (SELECT DISTINCT * FROM insurance_claims) c
WHERE claim_status = 'Pending' AND claim_date IS NOT NULL
  AND DATE '2026-01-01' - CAST(claim_date AS DATE) >= 30
