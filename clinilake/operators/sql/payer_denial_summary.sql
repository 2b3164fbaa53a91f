WITH g AS (
    SELECT payer_name, count(*) AS claims,
           count(*) FILTER (WHERE claim_status = 'Denied') AS denied,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p
    FROM insurance_claims GROUP BY payer_name
)
SELECT payer_name, claims, denied,
       CASE WHEN claims = 0 THEN 0.0 ELSE CAST((2 * CAST(denied AS HUGEINT) * 10000 + claims) // (2 * claims) AS DOUBLE) / 10000 END AS denial_rate,
       CAST(b AS DOUBLE) / 100 AS total_billed,
       CAST(p AS DOUBLE) / 100 AS total_paid
FROM g
