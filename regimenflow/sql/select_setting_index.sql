SELECT patient_id, setting_index FROM patients
