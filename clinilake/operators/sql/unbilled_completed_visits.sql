SELECT DISTINCT visit_id, patient_id, provider_id, visit_date
FROM patient_visits v
WHERE v.visit_id IS NOT NULL AND v.visit_status = 'Completed'
  AND NOT EXISTS (SELECT 1 FROM insurance_claims c WHERE c.visit_id = v.visit_id)
