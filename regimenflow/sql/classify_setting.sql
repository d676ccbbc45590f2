WITH s AS (
  SELECT l.*, c.setting_index,
         row_number() OVER (PARTITION BY l.patient_id ORDER BY l.line_start, l.line_of_therapy)
           AS seq_n
  FROM @build_lines@ l JOIN @_valid_cohort@ c USING (patient_id))
SELECT patient_id, line_name, category, sub_category, line_of_therapy, seq_n, line_start,
       line_end, days_on_therapy, setting_index,
       CASE WHEN line_of_therapy = 1 AND line_start < treatment_index
                 AND treatment_index - line_start <= w.before_days THEN 'NEO-ADJUVANT'
            WHEN seq_n = 1 AND line_start > setting_index
                 AND line_start - setting_index <= w.after_days THEN 'ADJUVANT'
            ELSE 'ADVANCED' END AS line_setting
FROM s, @_windows@ w
