WITH sp AS (
    SELECT p.provider_id, p.region_id, r.region_name, r.network_tier
    FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id, sp.region_id, sp.region_name, sp.network_tier, v.visit_date
    FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT spv.region_id, spv.region_name, spv.network_tier, spv.visit_date
    FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
vc AS (
    SELECT p.provider_id, p.provider_name, p.specialty, v.region_id, r.region_name, r.state,
           CASE r.network_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 ELSE 0 END AS tier_priority
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers p ON v.provider_id = p.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
)
SELECT 'gold_provider_performance' AS mart, (SELECT count(*) FROM spv) AS row_count
UNION ALL SELECT 'gold_provider_revenue', (
    SELECT count(*) FROM (SELECT DISTINCT provider_id, provider_name, specialty, region_id, tier_priority FROM vc))
UNION ALL SELECT 'gold_region_revenue', (
    SELECT count(*) FROM (SELECT DISTINCT region_id, region_name, state, tier_priority FROM vc))
UNION ALL SELECT 'gold_region_monthly', (
    SELECT count(*) FROM (SELECT DISTINCT region_id, region_name, network_tier,
                                 date_trunc('month', CAST(visit_date AS DATE)) FROM sc))
