SELECT *, CAST(CAST(hire_date AS DATE) AS TIMESTAMP) AS updated_at FROM providers
