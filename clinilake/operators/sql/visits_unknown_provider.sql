SELECT DISTINCT visit_id, provider_id, visit_date, visit_status
FROM patient_visits v
WHERE v.provider_id IS NULL OR NOT EXISTS (SELECT 1 FROM providers p WHERE p.provider_id = v.provider_id)
