SELECT DISTINCT e.*
FROM @extract_exposures@ e JOIN @_valid_cohort@ c ON e.patient_id = c.patient_id
WHERE c.treatment_index IS NOT NULL AND e.startdate >= c.treatment_index
