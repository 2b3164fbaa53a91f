WITH b AS (
    SELECT CAST(date_trunc('month', CAST(visit_date AS DATE)) AS DATE) AS visit_month, diagnosis_code, visit_id
    FROM patient_visits WHERE visit_id IS NOT NULL AND visit_date IS NOT NULL
),
c AS (SELECT visit_month, diagnosis_code, count(DISTINCT visit_id) AS visits FROM b GROUP BY ALL),
m AS (SELECT visit_month, count(DISTINCT visit_id) AS n FROM b GROUP BY ALL)
SELECT c.visit_month, c.diagnosis_code, c.visits,
       CAST((2 * CAST(c.visits AS HUGEINT) * 10000 + m.n) // (2 * m.n) AS DOUBLE) / 10000 AS share
FROM c JOIN m ON c.visit_month = m.visit_month
