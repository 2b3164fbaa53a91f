SELECT DISTINCT v.visit_id, v.provider_id, v.region_id AS visit_region_id, p.region_id AS provider_region_id
FROM patient_visits v
JOIN providers p ON v.provider_id = p.provider_id
WHERE v.region_id IS NOT NULL AND p.region_id IS NOT NULL AND v.region_id <> p.region_id
