SELECT l.patient_id, l.line_of_therapy, l.line_name, l.line_start, l.line_end,
       c.setting_index,
       row_number() OVER (PARTITION BY l.patient_id ORDER BY l.line_start, l.line_of_therapy)
         AS seq_n
FROM @build_lines@ l JOIN @_valid_cohort@ c USING (patient_id)
