SELECT line_id, patient_id,
       dense_rank() OVER (PARTITION BY patient_id ORDER BY line_of_therapy)
       + min(line_of_therapy) OVER (PARTITION BY patient_id) - 1 AS line_of_therapy
FROM chart_lines
