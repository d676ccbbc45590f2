WITH n AS (SELECT *, row_number() OVER (PARTITION BY patient_id
                                        ORDER BY line_of_therapy, line_start, line_id) AS rn
           FROM chart_lines)
SELECT line_id, patient_id,
       rn + min(line_of_therapy - rn) OVER (PARTITION BY patient_id
            ORDER BY line_of_therapy, line_start, line_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS line_of_therapy
FROM n
