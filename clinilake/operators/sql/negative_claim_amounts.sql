SELECT claim_id, visit_id, billed_amount, allowed_amount, paid_amount, discount_amount,
       list_filter([CASE WHEN billed_amount < 0 THEN 'billed_amount' END,
                    CASE WHEN allowed_amount < 0 THEN 'allowed_amount' END,
                    CASE WHEN paid_amount < 0 THEN 'paid_amount' END,
                    CASE WHEN discount_amount < 0 THEN 'discount_amount' END], lambda x: x IS NOT NULL) AS negative_columns
FROM insurance_claims
WHERE billed_amount < 0 OR allowed_amount < 0 OR paid_amount < 0 OR discount_amount < 0
