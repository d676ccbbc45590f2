SELECT *, CAST(NULL AS DATE) AS setting_index, 'NA' AS line_setting,
       row_number() OVER (PARTITION BY patient_id ORDER BY line_start, line_of_therapy) AS seq_n
FROM @build_lines@
