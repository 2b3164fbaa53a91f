WITH sp AS (
    SELECT p.provider_id, p.specialty FROM providers p LEFT JOIN region_lookup r ON p.region_id = r.region_id
),
spv AS (
    SELECT v.visit_id, sp.specialty, v.visit_status FROM patient_visits v LEFT JOIN sp ON v.provider_id = sp.provider_id
),
sc AS (
    SELECT spv.specialty, c.claim_status = 'Denied' AS is_denied
    FROM insurance_claims c LEFT JOIN spv ON c.visit_id = spv.visit_id
),
u AS (
    SELECT specialty, 1 AS v, CASE WHEN visit_status = 'Completed' THEN 1 ELSE 0 END AS c, 0 AS k, 0 AS d FROM spv
    UNION ALL
    SELECT specialty, 0, 0, 1, CASE WHEN is_denied THEN 1 ELSE 0 END FROM sc
),
g AS (
    SELECT specialty, CAST(sum(v) AS BIGINT) AS visits, CAST(sum(c) AS BIGINT) AS completed,
           CAST(sum(k) AS BIGINT) AS claims, CAST(sum(d) AS BIGINT) AS denied
    FROM u GROUP BY specialty
)
SELECT specialty, visits, completed, claims, denied,
       CASE WHEN claims = 0 THEN 0.0 ELSE CAST((2 * CAST(denied AS HUGEINT) * 10000 + claims) // (2 * claims) AS DOUBLE) / 10000 END AS denial_rate
FROM g
