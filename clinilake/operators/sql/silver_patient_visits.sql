WITH sp AS (
    SELECT p.provider_id, p.provider_name, p.specialty, p.npi_number, p.region_id,
           r.region_name, r.state, r.timezone, r.network_tier
    FROM providers p
    LEFT JOIN region_lookup r ON p.region_id = r.region_id
)
SELECT v.visit_id, v.patient_id, v.provider_id, sp.provider_name, sp.specialty, sp.npi_number,
       sp.region_id, sp.region_name, sp.state, sp.timezone, sp.network_tier,
       v.visit_date, v.visit_type, v.diagnosis_code, v.visit_status, v.created_at
FROM patient_visits v
LEFT JOIN sp ON v.provider_id = sp.provider_id
