SELECT patient_id, base_name AS line_name, base_category AS category,
       base_sub_category AS sub_category, line_of_therapy,
       min(regimen_start_date) AS line_start, max(regimen_end_date) AS line_end,
       sum(regimen_end_date - regimen_start_date) AS days_on_therapy
FROM @_based_regimens@
GROUP BY patient_id, base_name, base_category, base_sub_category, line_of_therapy
