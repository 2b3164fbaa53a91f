SELECT claim_id, visit_id, billed_amount,
       list_filter([CASE WHEN claim_id IS NULL THEN 'claim_id' END,
                    CASE WHEN visit_id IS NULL THEN 'visit_id' END,
                    CASE WHEN billed_amount IS NULL THEN 'billed_amount' END], lambda x: x IS NOT NULL) AS missing
FROM insurance_claims
WHERE claim_id IS NULL OR visit_id IS NULL OR billed_amount IS NULL
