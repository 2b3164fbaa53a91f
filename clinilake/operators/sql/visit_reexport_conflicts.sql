WITH v AS (SELECT DISTINCT * FROM patient_visits WHERE visit_id IS NOT NULL)
SELECT visit_id, count(*) AS versions,
       list_sort(list(DISTINCT visit_status) FILTER (WHERE visit_status IS NOT NULL)) AS statuses,
       arg_max_null(visit_status, {'c': coalesce(created_at, ''), 's': coalesce(visit_status, '')}) AS latest_status,
       max(created_at) AS latest_created_at
FROM v GROUP BY visit_id HAVING count(*) >= 2
