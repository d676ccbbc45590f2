SELECT * FROM (
  SELECT patient_id, dt AS seg_start,
         lead(dt) OVER (PARTITION BY patient_id ORDER BY dt) AS seg_end
  FROM @change_points@)
WHERE seg_end IS NOT NULL
