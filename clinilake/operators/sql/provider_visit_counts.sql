SELECT v.provider_id,
       count(*) AS total_visits,
       count(*) FILTER (WHERE v.visit_status = 'Completed') AS completed_visits,
       count(*) FILTER (WHERE v.visit_status = 'No-Show') AS no_show_visits,
       count(*) FILTER (WHERE v.visit_status = 'Cancelled') AS cancelled_visits
FROM patient_visits v
LEFT JOIN providers p ON v.provider_id = p.provider_id
LEFT JOIN region_lookup r ON p.region_id = r.region_id
GROUP BY v.provider_id
