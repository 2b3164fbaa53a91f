SELECT CAST(date_trunc('month', CAST(claim_date AS DATE)) AS DATE) AS claim_month, claim_status,
       count(*) AS claims,
       CAST(sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS DOUBLE) / 100 AS total_billed
FROM (SELECT DISTINCT * FROM insurance_claims) c
GROUP BY ALL
