WITH c AS (SELECT * FROM insurance_claims)
SELECT 'claim_id' AS column_name, 'unique' AS check_name, 'error' AS severity,
       (SELECT count(*) FROM (SELECT claim_id FROM c WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1)) AS failures
UNION ALL SELECT 'claim_id', 'not_null', 'error', count(*) FILTER (WHERE claim_id IS NULL) FROM c
UNION ALL SELECT 'visit_id', 'not_null', 'error', count(*) FILTER (WHERE visit_id IS NULL) FROM c
UNION ALL SELECT 'billed_amount', 'not_null', 'error', count(*) FILTER (WHERE billed_amount IS NULL) FROM c
UNION ALL SELECT 'billed_amount', 'non_negative', 'error', count(*) FILTER (WHERE billed_amount < 0) FROM c
UNION ALL SELECT 'allowed_amount', 'non_negative', 'error', count(*) FILTER (WHERE allowed_amount < 0) FROM c
UNION ALL SELECT 'paid_amount', 'non_negative', 'error', count(*) FILTER (WHERE paid_amount < 0) FROM c
UNION ALL SELECT 'discount_amount', 'non_negative', 'error', count(*) FILTER (WHERE discount_amount < 0) FROM c
UNION ALL SELECT 'claim_date', 'not_future_date', 'error', count(*) FILTER (WHERE CAST(claim_date AS DATE) > DATE '2026-01-01') FROM c
UNION ALL SELECT 'payer_name', 'accepted_values', 'warn', count(DISTINCT payer_name) FILTER (
    WHERE payer_name NOT IN ('Aetna', 'BlueCross BlueShield', 'UnitedHealthcare', 'Cigna', 'Medicare', 'Medicaid')) FROM c
UNION ALL SELECT 'claim_status', 'accepted_values', 'warn', count(DISTINCT claim_status) FILTER (
    WHERE claim_status NOT IN ('Paid', 'Pending', 'Denied', 'Partially Paid')) FROM c
