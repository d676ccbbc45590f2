WITH c AS (SELECT *, coalesce(line_end, line_start + CAST(days_on_therapy AS INTEGER)) AS until FROM chart_lines),
p AS (
  SELECT c.line_id, l.*, least(l.line_end, c.until) - greatest(l.line_start, c.line_start) AS shared
  FROM c JOIN @build_lines@ l ON l.patient_id = c.patient_id),
b AS (SELECT * FROM p WHERE shared > 0
      QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY shared DESC, line_of_therapy) = 1)
SELECT c.line_id, c.patient_id, b.line_of_therapy AS derived_line, coalesce(b.shared, 0) AS overlap_days,
       list_sort(list_transform(string_split(c.line_name, ','), lambda x: upper(trim(x))))
         = list_sort(list_transform(string_split(b.line_name, ','), lambda x: upper(trim(x)))) AS same_drugs,
       c.line_of_therapy = b.line_of_therapy AS same_number,
       b.line_start - c.line_start AS start_diff
FROM c LEFT JOIN b USING (line_id)
