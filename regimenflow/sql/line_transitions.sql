SELECT a.line_of_therapy AS from_line, a.line_name AS from_name,
       coalesce(b.line_name, 'END') AS to_name, count(DISTINCT a.patient_id) AS n_patients
FROM @build_lines@ a
LEFT JOIN @build_lines@ b
  ON a.patient_id = b.patient_id AND b.line_of_therapy = a.line_of_therapy + 1
GROUP BY 1, 2, 3
