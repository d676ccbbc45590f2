WITH n AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY regimen_start_date) AS i
           FROM @_based_regimens@)
SELECT a.patient_id, a.regimen_end_date AS free_start, b.regimen_start_date AS free_end,
       b.regimen_start_date - a.regimen_end_date AS free_days,
       a.line_of_therapy AS line_before, b.line_of_therapy AS line_after,
       a.line_of_therapy = b.line_of_therapy AS within_line
FROM n a JOIN n b ON a.patient_id = b.patient_id AND b.i = a.i + 1
WHERE b.regimen_start_date > a.regimen_end_date
