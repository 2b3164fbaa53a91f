WITH spv AS (
    SELECT v.visit_id, v.visit_date
    FROM patient_visits v
    LEFT JOIN (SELECT p.provider_id FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id) sp
      ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT c.payer_name, spv.visit_date, c.claim_date
    FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
l AS (
    SELECT payer_name, CAST(CAST(claim_date AS DATE) - CAST(visit_date AS DATE) AS INTEGER) AS lag_days
    FROM sc WHERE visit_date IS NOT NULL AND claim_date IS NOT NULL
)
SELECT payer_name, count(*) AS claims, min(lag_days) AS min_lag_days, max(lag_days) AS max_lag_days,
       avg(lag_days) AS mean_lag_days
FROM l GROUP BY payer_name
