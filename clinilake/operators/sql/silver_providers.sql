SELECT p.provider_id, p.provider_name, p.specialty, p.npi_number, p.region_id,
       r.region_name, r.state, r.timezone, r.network_tier, p.hire_date, p.active_flag
FROM providers p
LEFT JOIN region_lookup r ON p.region_id = r.region_id
