SELECT DISTINCT provider_id, provider_name, region_id
FROM providers p
WHERE p.region_id IS NULL OR NOT EXISTS (SELECT 1 FROM region_lookup r WHERE r.region_id = p.region_id)
