SELECT a.patient_id, a.line_of_therapy, a.line_name, b.line_start IS NOT NULL AS has_next,
       CAST(b.line_start - a.line_start AS INTEGER) AS next_start_days,
       CAST(b.line_start - a.line_end AS INTEGER) AS free_days
FROM @build_lines@ a
LEFT JOIN @build_lines@ b
  ON a.patient_id = b.patient_id AND b.line_of_therapy = a.line_of_therapy + 1
