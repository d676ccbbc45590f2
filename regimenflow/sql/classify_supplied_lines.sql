SELECT line_id, patient_id,
       CASE WHEN coalesce(line_of_therapy = 1 AND line_start < treatment_index
                          AND treatment_index - line_start <= w.before_days, false)
            THEN 'NEO-ADJUVANT'
            WHEN coalesce(seq_n = 1 AND line_start > setting_index
                          AND line_start - setting_index <= w.after_days, false)
            THEN 'ADJUVANT' ELSE 'ADVANCED' END AS line_setting
FROM chart_lines, @_windows@ w
