SELECT DISTINCT claim_id, visit_id, payer_name, billed_amount, claim_date
FROM insurance_claims c
WHERE c.visit_id IS NULL OR NOT EXISTS (SELECT 1 FROM patient_visits v WHERE v.visit_id = c.visit_id)
