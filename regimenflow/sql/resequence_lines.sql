SELECT line_id, patient_id, line_of_therapy,
       row_number() OVER (PARTITION BY patient_id, line_of_therapy
                          ORDER BY line_start, line_id) AS seq_n
FROM chart_lines
