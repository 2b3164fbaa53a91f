SELECT p.provider_id, p.provider_name, p.specialty, r.region_id,
       r.region_name, r.state, r.network_tier, p.npi_number
FROM providers p
LEFT JOIN region_lookup r ON p.region_id = r.region_id
