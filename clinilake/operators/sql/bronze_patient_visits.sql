SELECT * FROM patient_visits
