SELECT patient_id, treatment_index FROM patients
