WITH d AS (SELECT DISTINCT * FROM insurance_claims WHERE visit_id IS NOT NULL),
g AS (
    SELECT visit_id, count(DISTINCT claim_id) AS claim_count,
           list_sort(list(DISTINCT claim_id)) AS claim_ids,
           sum(CAST(round(paid_amount * 100) AS HUGEINT)) AS p
    FROM d GROUP BY visit_id
)
SELECT visit_id, claim_count, claim_ids, CAST(p AS DOUBLE) / 100 AS total_paid
FROM g WHERE claim_count >= 2
