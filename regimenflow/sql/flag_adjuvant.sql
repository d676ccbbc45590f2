SELECT line_id, patient_id,
       coalesce(seq_n = 1 AND line_start > setting_index
                AND line_start - setting_index <= w.after_days, false) AS adjuvant
FROM chart_lines, @_windows@ w
