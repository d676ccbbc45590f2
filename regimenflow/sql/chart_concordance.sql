WITH c AS (
  SELECT patient_id, line_name, line_start, count(*) OVER (PARTITION BY patient_id) AS n,
         row_number() OVER (PARTITION BY patient_id
                            ORDER BY line_of_therapy, line_start, line_id) AS rn
  FROM chart_lines),
l AS (SELECT * FROM @build_lines@),
d AS (SELECT patient_id, count(*) AS n,
             max(CASE WHEN line_of_therapy = 1 THEN line_name END) AS name,
             max(CASE WHEN line_of_therapy = 1 THEN line_start END) AS start
      FROM l GROUP BY patient_id)
SELECT c.patient_id, c.line_name AS chart_first, d.name AS derived_first,
       coalesce(list_sort(list_transform(string_split(c.line_name, ','), lambda x: upper(trim(x))))
         = list_sort(list_transform(string_split(d.name, ','), lambda x: upper(trim(x)))), false)
         AS same_first,
       c.n AS chart_lines, d.n AS derived_lines,
       CAST(d.start - c.line_start AS INTEGER) AS start_diff
FROM c JOIN d USING (patient_id) WHERE c.rn = 1
