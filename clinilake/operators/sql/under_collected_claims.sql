SELECT claim_id, payer_name, claim_status, allowed_amount, paid_amount,
       CAST(CAST(round(allowed_amount * 100) AS BIGINT) - CAST(round(paid_amount * 100) AS BIGINT) AS DOUBLE) / 100 AS shortfall
FROM (SELECT DISTINCT * FROM insurance_claims) c
WHERE claim_status IN ('Paid', 'Partially Paid')
  AND paid_amount IS NOT NULL AND allowed_amount IS NOT NULL
  AND paid_amount < allowed_amount
