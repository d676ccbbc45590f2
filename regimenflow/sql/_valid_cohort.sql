SELECT DISTINCT patient_id, treatment_index, setting_index FROM patients
WHERE patient_id NOT IN (SELECT patient_id FROM @validate_cohort@)
