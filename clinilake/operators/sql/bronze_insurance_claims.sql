SELECT * FROM insurance_claims
