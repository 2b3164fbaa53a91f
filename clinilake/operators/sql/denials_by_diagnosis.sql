WITH g AS (
    SELECT v.diagnosis_code, count(*) AS claims, count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied
    FROM insurance_claims c LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    GROUP BY v.diagnosis_code
)
SELECT diagnosis_code, claims, denied,
       CAST((2 * CAST(denied AS HUGEINT) * 10000 + claims) // (2 * claims) AS DOUBLE) / 10000 AS denial_rate
FROM g
