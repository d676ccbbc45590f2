SELECT patient_id, regimen_start_date, regimen_end_date, base_name, line_of_therapy,
       CAST(regimen_end_date - regimen_start_date AS INTEGER) AS regimen_days
FROM @_based_regimens@
