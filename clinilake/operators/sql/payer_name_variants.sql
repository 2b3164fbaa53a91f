WITH g AS (
    SELECT payer_name, count(*) AS claims,
           sum(CAST(round(billed_amount * 100) AS HUGEINT)) AS b,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p
    FROM insurance_claims WHERE payer_name IS NOT NULL GROUP BY payer_name
)
SELECT lower(regexp_replace(payer_name, '\s', '', 'g')) AS payer_key, payer_name, claims,
       CAST(b AS DOUBLE) / 100 AS total_billed, CAST(p AS DOUBLE) / 100 AS total_paid,
       payer_name IN ('Aetna', 'BlueCross BlueShield', 'UnitedHealthcare', 'Cigna', 'Medicare', 'Medicaid') AS is_accepted,
       count(*) OVER (PARTITION BY lower(regexp_replace(payer_name, '\s', '', 'g'))) AS spellings
FROM g
