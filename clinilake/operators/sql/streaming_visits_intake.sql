SELECT * FROM patient_visits
WHERE visit_id IS NOT NULL AND visit_date IS NOT NULL
  AND TRY_CAST(visit_date AS DATE) IS NOT NULL AND CAST(visit_date AS DATE) <= DATE '2026-01-01'
