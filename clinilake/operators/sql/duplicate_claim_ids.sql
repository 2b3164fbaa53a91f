SELECT claim_id, count(*) AS n_rows FROM insurance_claims WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1
