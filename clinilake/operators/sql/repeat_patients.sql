SELECT patient_id, count(DISTINCT visit_id) AS visits, count(DISTINCT provider_id) AS providers,
       min(CAST(visit_date AS DATE)) AS first_visit, max(CAST(visit_date AS DATE)) AS last_visit
FROM patient_visits
WHERE patient_id IS NOT NULL AND visit_id IS NOT NULL
GROUP BY patient_id
HAVING count(DISTINCT visit_id) >= 2
