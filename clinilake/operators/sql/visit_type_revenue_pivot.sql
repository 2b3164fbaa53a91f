WITH vc AS (
    SELECT v.region_id, v.visit_type, CAST(round(c.paid_amount * 100) AS HUGEINT) AS p
    FROM insurance_claims c
    LEFT JOIN patient_visits v ON c.visit_id = v.visit_id
    LEFT JOIN providers pr ON v.provider_id = pr.provider_id
    LEFT JOIN region_lookup r ON v.region_id = r.region_id
)
SELECT region_id,
       CAST(coalesce(sum(p) FILTER (WHERE visit_type = 'New Patient'), 0) AS DOUBLE) / 100 AS new_patient_paid,
       CAST(coalesce(sum(p) FILTER (WHERE visit_type = 'Follow-Up'), 0) AS DOUBLE) / 100 AS follow_up_paid,
       CAST(coalesce(sum(p) FILTER (WHERE visit_type = 'Annual Physical'), 0) AS DOUBLE) / 100 AS annual_physical_paid,
       CAST(coalesce(sum(p) FILTER (WHERE visit_type = 'Urgent Care'), 0) AS DOUBLE) / 100 AS urgent_care_paid,
       CAST(coalesce(sum(p) FILTER (WHERE visit_type = 'Telehealth'), 0) AS DOUBLE) / 100 AS telehealth_paid,
       CAST(coalesce(sum(p) FILTER (WHERE visit_type IS NULL OR visit_type NOT IN
            ('New Patient', 'Follow-Up', 'Annual Physical', 'Urgent Care', 'Telehealth')), 0) AS DOUBLE) / 100 AS other_paid
FROM vc GROUP BY region_id
