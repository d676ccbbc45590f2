SELECT l.*, c.treatment_index FROM @_summarized@ l JOIN @_valid_cohort@ c USING (patient_id)
