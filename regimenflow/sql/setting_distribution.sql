SELECT line_setting, line_of_therapy, count(*) AS n_lines,
       count(DISTINCT patient_id) AS n_patients
FROM @classify_setting@ GROUP BY 1, 2
