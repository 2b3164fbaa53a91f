WITH
pv AS (SELECT * FROM patient_visits),
ic AS (SELECT * FROM insurance_claims),
pr AS (SELECT * FROM providers),
rl AS (SELECT region_id, region_name, state, timezone, network_tier FROM region_lookup),
s_providers AS (
    SELECT p.provider_id, p.provider_name, p.specialty, p.npi_number, p.region_id,
           r.region_name, r.state, r.timezone, r.network_tier, p.hire_date, p.active_flag
    FROM pr p LEFT JOIN rl r ON p.region_id = r.region_id
),
s_roster AS (
    SELECT p.provider_id, r.region_id FROM pr p LEFT JOIN rl r ON p.region_id = r.region_id
),
s_visits AS (
    SELECT v.visit_id, v.provider_id, sp.provider_name, sp.specialty, sp.region_id, sp.region_name, sp.network_tier,
           v.visit_date, v.visit_status
    FROM pv v LEFT JOIN s_providers sp ON v.provider_id = sp.provider_id
),
s_claims AS (
    SELECT c.claim_id, c.visit_id, sv.provider_id, sv.region_id, sv.region_name, sv.network_tier, sv.visit_date,
           c.billed_amount, c.allowed_amount, c.paid_amount, c.discount_amount, c.claim_status, c.claim_date,
           c.claim_status = 'Denied' AS is_denied,
           CAST(round(c.billed_amount * 100) AS BIGINT) - CAST(round(c.discount_amount * 100) AS BIGINT) AS net_expected_c
    FROM ic c LEFT JOIN s_visits sv ON c.visit_id = sv.visit_id
),
s_visit_claims AS (
    SELECT v.visit_id, p.provider_id, p.provider_name, p.specialty, v.region_id, r.region_name, r.state,
           r.network_tier, c.claim_id, c.paid_amount, c.billed_amount, c.discount_amount, c.claim_date
    FROM ic c
    LEFT JOIN pv v ON c.visit_id = v.visit_id
    LEFT JOIN pr p ON v.provider_id = p.provider_id
    LEFT JOIN rl r ON v.region_id = r.region_id
),
va AS (
    SELECT provider_id, count(*) FILTER (WHERE visit_status = 'Completed') AS cv FROM s_visits GROUP BY provider_id
),
ca AS (
    SELECT provider_id, count(*) AS tc, count(*) FILTER (WHERE is_denied) AS dc,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b, sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p
    FROM s_claims GROUP BY provider_id
),
g_perf AS (
    SELECT v.provider_id,
           coalesce(ca.b, 0) AS b, coalesce(ca.p, 0) AS p,
           CASE WHEN coalesce(ca.tc, 0) = 0 THEN 0.0
                ELSE CAST((2 * CAST(ca.dc AS HUGEINT) * 10000 + ca.tc) // (2 * ca.tc) AS DOUBLE) / 10000 END AS denial_rate,
           CASE WHEN coalesce(va.cv, 0) = 0 THEN 0.0 WHEN ca.p IS NULL THEN NULL
                ELSE CAST(sign(ca.p) * ((2 * abs(ca.p) + va.cv) // (2 * va.cv)) AS DOUBLE) / 100 END AS avg_rev
    FROM s_visits v LEFT JOIN va ON v.provider_id = va.provider_id LEFT JOIN ca ON v.provider_id = ca.provider_id
),
g_prov_rev AS (
    SELECT provider_id,
           CASE network_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 ELSE 0 END AS tier_priority,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p, sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b
    FROM s_visit_claims GROUP BY provider_id, provider_name, specialty, region_id, 2
),
g_reg_rev AS (
    SELECT region_id,
           CASE network_tier WHEN 'Tier 1' THEN 1 WHEN 'Tier 2' THEN 2 WHEN 'Tier 3' THEN 3 ELSE 0 END AS tier_priority,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p, sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b
    FROM s_visit_claims GROUP BY region_id, region_name, state, 2
),
g_monthly AS (
    SELECT region_id, count(*) FILTER (WHERE is_denied) AS denied_claims,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b, sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p
    FROM s_claims
    GROUP BY region_id, region_name, network_tier, date_trunc('month', CAST(visit_date AS DATE))
),
g_monthly_rate AS (
    SELECT region_id, denied_claims,
           CASE WHEN b = 0 THEN 0.0 WHEN b IS NULL OR p IS NULL THEN NULL
                ELSE CAST(sign(p) * sign(b) * ((2 * abs(p) * 10000 + abs(b)) // (2 * abs(b))) AS DOUBLE) / 10000 END
               AS collection_rate
    FROM g_monthly
),
roster AS (
    SELECT provider_id, CAST(CAST(hire_date AS DATE) AS TIMESTAMP) AS updated_at FROM pr
),
snap AS (
    SELECT provider_id, md5(provider_id || '|' || coalesce(CAST(updated_at AS VARCHAR), '')) AS dbt_scd_id,
           updated_at AS dbt_valid_from
    FROM roster
    WHERE provider_id IN (SELECT provider_id FROM roster WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) = 1)
),
counts AS (
    SELECT 'bronze_patient_visits' AS model, 'visit_id' AS column_name, 'unique' AS check_name, 'error' AS severity,
           (SELECT count(*) FROM (SELECT visit_id FROM pv WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'bronze_patient_visits', 'visit_id', 'not_null', 'error', (SELECT count(*) FROM pv WHERE visit_id IS NULL)
    UNION ALL SELECT 'bronze_patient_visits', 'patient_id', 'not_null', 'error', (SELECT count(*) FROM pv WHERE patient_id IS NULL)
    UNION ALL SELECT 'bronze_patient_visits', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM pv WHERE provider_id IS NULL)
    UNION ALL SELECT 'bronze_patient_visits', 'region_id', 'not_null', 'warn', (SELECT count(*) FROM pv WHERE region_id IS NULL)
    UNION ALL SELECT 'bronze_patient_visits', 'visit_date', 'not_null', 'error', (SELECT count(*) FROM pv WHERE visit_date IS NULL)
    UNION ALL SELECT 'bronze_patient_visits', 'visit_type', 'accepted_values', 'warn', (SELECT count(DISTINCT visit_type) FROM pv
        WHERE visit_type NOT IN ('New Patient', 'Follow-Up', 'Annual Physical', 'Urgent Care', 'Telehealth'))
    UNION ALL SELECT 'bronze_patient_visits', 'visit_status', 'accepted_values', 'warn', (SELECT count(DISTINCT visit_status) FROM pv
        WHERE visit_status NOT IN ('Completed', 'No-Show', 'Cancelled'))
    UNION ALL SELECT 'bronze_patient_visits', 'visit_date', 'not_future_date', 'error',
        (SELECT count(*) FROM pv WHERE CAST(visit_date AS DATE) > DATE '2026-01-01')
    UNION ALL SELECT 'bronze_insurance_claims', 'claim_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT claim_id FROM ic WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1))
    UNION ALL SELECT 'bronze_insurance_claims', 'claim_id', 'not_null', 'error', (SELECT count(*) FROM ic WHERE claim_id IS NULL)
    UNION ALL SELECT 'bronze_insurance_claims', 'visit_id', 'not_null', 'error', (SELECT count(*) FROM ic WHERE visit_id IS NULL)
    UNION ALL SELECT 'bronze_insurance_claims', 'billed_amount', 'not_null', 'error', (SELECT count(*) FROM ic WHERE billed_amount IS NULL)
    UNION ALL SELECT 'bronze_insurance_claims', 'payer_name', 'accepted_values', 'warn', (SELECT count(DISTINCT payer_name) FROM ic
        WHERE payer_name NOT IN ('Aetna', 'BlueCross BlueShield', 'UnitedHealthcare', 'Cigna', 'Medicare', 'Medicaid'))
    UNION ALL SELECT 'bronze_insurance_claims', 'claim_status', 'accepted_values', 'warn', (SELECT count(DISTINCT claim_status) FROM ic
        WHERE claim_status NOT IN ('Paid', 'Pending', 'Denied', 'Partially Paid'))
    UNION ALL SELECT 'bronze_insurance_claims', 'billed_amount', 'non_negative', 'error', (SELECT count(*) FROM ic WHERE billed_amount < 0)
    UNION ALL SELECT 'bronze_insurance_claims', 'allowed_amount', 'non_negative', 'error', (SELECT count(*) FROM ic WHERE allowed_amount < 0)
    UNION ALL SELECT 'bronze_insurance_claims', 'paid_amount', 'non_negative', 'error', (SELECT count(*) FROM ic WHERE paid_amount < 0)
    UNION ALL SELECT 'bronze_insurance_claims', 'discount_amount', 'non_negative', 'error', (SELECT count(*) FROM ic WHERE discount_amount < 0)
    UNION ALL SELECT 'bronze_insurance_claims', 'claim_date', 'not_future_date', 'error',
        (SELECT count(*) FROM ic WHERE CAST(claim_date AS DATE) > DATE '2026-01-01')
    UNION ALL SELECT 'bronze_providers', 'provider_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT provider_id FROM pr WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1))
    UNION ALL SELECT 'bronze_providers', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM pr WHERE provider_id IS NULL)
    UNION ALL SELECT 'bronze_providers', 'provider_name', 'not_null', 'error', (SELECT count(*) FROM pr WHERE provider_name IS NULL)
    UNION ALL SELECT 'bronze_providers', 'region_id', 'not_null', 'warn', (SELECT count(*) FROM pr WHERE region_id IS NULL)
    UNION ALL SELECT 'bronze_region_lookup', 'region_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT region_id FROM rl WHERE region_id IS NOT NULL GROUP BY region_id HAVING count(*) > 1))
    UNION ALL SELECT 'bronze_region_lookup', 'region_id', 'not_null', 'error', (SELECT count(*) FROM rl WHERE region_id IS NULL)
    UNION ALL SELECT 'bronze_region_lookup', 'network_tier', 'accepted_values', 'warn', (SELECT count(DISTINCT network_tier) FROM rl
        WHERE network_tier NOT IN ('Tier 1', 'Tier 2', 'Tier 3'))
    UNION ALL SELECT 'silver_providers', 'provider_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT provider_id FROM s_providers WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1))
    UNION ALL SELECT 'silver_providers', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM s_providers WHERE provider_id IS NULL)
    UNION ALL SELECT 'silver_provider_roster', 'provider_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT provider_id FROM s_roster WHERE provider_id IS NOT NULL GROUP BY provider_id HAVING count(*) > 1))
    UNION ALL SELECT 'silver_provider_roster', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM s_roster WHERE provider_id IS NULL)
    UNION ALL SELECT 'silver_patient_visits', 'visit_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT visit_id FROM s_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1))
    UNION ALL SELECT 'silver_patient_visits', 'visit_id', 'not_null', 'error', (SELECT count(*) FROM s_visits WHERE visit_id IS NULL)
    UNION ALL SELECT 'silver_patient_visits', 'visit_status', 'accepted_values', 'warn', (SELECT count(DISTINCT visit_status) FROM s_visits
        WHERE visit_status NOT IN ('Completed', 'No-Show', 'Cancelled'))
    UNION ALL SELECT 'silver_patient_visits', 'visit_date', 'not_future_date', 'error',
        (SELECT count(*) FROM s_visits WHERE CAST(visit_date AS DATE) > DATE '2026-01-01')
    UNION ALL SELECT 'silver_claims', 'claim_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT claim_id FROM s_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1))
    UNION ALL SELECT 'silver_claims', 'claim_id', 'not_null', 'error', (SELECT count(*) FROM s_claims WHERE claim_id IS NULL)
    UNION ALL SELECT 'silver_claims', 'billed_amount', 'non_negative', 'error', (SELECT count(*) FROM s_claims WHERE billed_amount < 0)
    UNION ALL SELECT 'silver_claims', 'discount_amount', 'non_negative', 'error', (SELECT count(*) FROM s_claims WHERE discount_amount < 0)
    UNION ALL SELECT 'silver_claims', 'net_expected_amount', 'non_negative', 'error', (SELECT count(*) FROM s_claims WHERE net_expected_c < 0)
    UNION ALL SELECT 'silver_claims', 'claim_date', 'not_future_date', 'error',
        (SELECT count(*) FROM s_claims WHERE CAST(claim_date AS DATE) > DATE '2026-01-01')
    UNION ALL SELECT 'silver_visit_claims', 'visit_id', 'not_null', 'error', (SELECT count(*) FROM s_visit_claims WHERE visit_id IS NULL)
    UNION ALL SELECT 'silver_visit_claims', 'claim_id', 'not_null', 'warn', (SELECT count(*) FROM s_visit_claims WHERE claim_id IS NULL)
    UNION ALL SELECT 'silver_visit_claims', 'billed_amount', 'non_negative', 'error', (SELECT count(*) FROM s_visit_claims WHERE billed_amount < 0)
    UNION ALL SELECT 'silver_visit_claims', 'discount_amount', 'non_negative', 'error', (SELECT count(*) FROM s_visit_claims WHERE discount_amount < 0)
    UNION ALL SELECT 'silver_visit_claims', 'claim_date', 'not_future_date', 'error',
        (SELECT count(*) FROM s_visit_claims WHERE CAST(claim_date AS DATE) > DATE '2026-01-01')
    UNION ALL SELECT 'gold_provider_performance', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM g_perf WHERE provider_id IS NULL)
    UNION ALL SELECT 'gold_provider_performance', 'average_rev_per_visit', 'non_negative', 'warn', (SELECT count(*) FROM g_perf WHERE avg_rev < 0)
    UNION ALL SELECT 'gold_provider_performance', 'total_billed', 'non_negative', 'error', (SELECT count(*) FROM g_perf WHERE b < 0)
    UNION ALL SELECT 'gold_provider_performance', 'total_paid', 'non_negative', 'error', (SELECT count(*) FROM g_perf WHERE p < 0)
    UNION ALL SELECT 'gold_provider_performance', 'denial_rate', 'val_within_range', 'error',
        (SELECT count(*) FROM g_perf WHERE denial_rate < 0 OR denial_rate > 1)
    UNION ALL SELECT 'gold_provider_revenue', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM g_prov_rev WHERE provider_id IS NULL)
    UNION ALL SELECT 'gold_provider_revenue', 'tier_priority', 'accepted_values', 'warn', (SELECT count(DISTINCT tier_priority) FROM g_prov_rev
        WHERE tier_priority NOT IN (0, 1, 2, 3))
    UNION ALL SELECT 'gold_provider_revenue', 'total_paid', 'non_negative', 'error', (SELECT count(*) FROM g_prov_rev WHERE p < 0)
    UNION ALL SELECT 'gold_provider_revenue', 'total_billed', 'non_negative', 'error', (SELECT count(*) FROM g_prov_rev WHERE b < 0)
    UNION ALL SELECT 'gold_region_revenue', 'region_id', 'not_null', 'error', (SELECT count(*) FROM g_reg_rev WHERE region_id IS NULL)
    UNION ALL SELECT 'gold_region_revenue', 'tier_priority', 'accepted_values', 'warn', (SELECT count(DISTINCT tier_priority) FROM g_reg_rev
        WHERE tier_priority NOT IN (0, 1, 2, 3))
    UNION ALL SELECT 'gold_region_revenue', 'total_paid', 'non_negative', 'error', (SELECT count(*) FROM g_reg_rev WHERE p < 0)
    UNION ALL SELECT 'gold_region_revenue', 'total_billed', 'non_negative', 'error', (SELECT count(*) FROM g_reg_rev WHERE b < 0)
    UNION ALL SELECT 'gold_region_monthly', 'region_id', 'not_null', 'error', (SELECT count(*) FROM g_monthly_rate WHERE region_id IS NULL)
    UNION ALL SELECT 'gold_region_monthly', 'denied_claims', 'non_negative', 'warn', (SELECT count(*) FROM g_monthly_rate WHERE denied_claims < 0)
    UNION ALL SELECT 'gold_region_monthly', 'collection_rate', 'val_within_range', 'error',
        (SELECT count(*) FROM g_monthly_rate WHERE collection_rate < 0 OR collection_rate > 1)
    UNION ALL SELECT 'provider_roster', 'dbt_scd_id', 'unique', 'error',
        (SELECT count(*) FROM (SELECT dbt_scd_id FROM snap WHERE dbt_scd_id IS NOT NULL GROUP BY dbt_scd_id HAVING count(*) > 1))
    UNION ALL SELECT 'provider_roster', 'provider_id', 'not_null', 'error', (SELECT count(*) FROM snap WHERE provider_id IS NULL)
    UNION ALL SELECT 'provider_roster', 'dbt_valid_from', 'not_null', 'error', (SELECT count(*) FROM snap WHERE dbt_valid_from IS NULL)
    UNION ALL SELECT 'provider_roster', 'dbt_scd_id', 'not_null', 'error', (SELECT count(*) FROM snap WHERE dbt_scd_id IS NULL)
    UNION ALL SELECT 'silver_claims', 'discount_amount', 'discount_within_billed', 'error',
        (SELECT count(*) FROM s_claims WHERE billed_amount < discount_amount)
)
SELECT model, column_name, check_name, severity, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM counts
