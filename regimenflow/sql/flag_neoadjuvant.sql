SELECT line_id, patient_id,
       coalesce(line_of_therapy = 1 AND line_start < treatment_index
                AND treatment_index - line_start <= w.before_days, false) AS neoadjuvant
FROM chart_lines, @_windows@ w
