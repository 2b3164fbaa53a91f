SELECT visit_id, count(*) AS n_rows FROM patient_visits WHERE visit_id IS NOT NULL GROUP BY visit_id HAVING count(*) > 1
