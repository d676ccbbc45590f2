SELECT l.*, c.treatment_index FROM @_summarized_set@ l JOIN @_valid_cohort@ c USING (patient_id)
