SELECT visit_id, patient_id, provider_id, region_id, visit_date,
       list_filter([CASE WHEN visit_id IS NULL THEN 'visit_id' END,
                    CASE WHEN patient_id IS NULL THEN 'patient_id' END,
                    CASE WHEN provider_id IS NULL THEN 'provider_id' END,
                    CASE WHEN region_id IS NULL THEN 'region_id' END,
                    CASE WHEN visit_date IS NULL THEN 'visit_date' END], lambda x: x IS NOT NULL) AS missing
FROM patient_visits
WHERE visit_id IS NULL OR patient_id IS NULL OR provider_id IS NULL OR region_id IS NULL OR visit_date IS NULL
