-- The base of regimen j is the earliest regimen i <= j containing every regimen i..j.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY regimen_start_date) AS i
           FROM @build_regimens@),
c AS (SELECT a.patient_id, a.i AS ai, b.i AS bi, a.product_name LIKE ('%' || replace(replace(replace(replace(b.product_name, '\', '\\'), '_', '\_'), '%', '\%'), ',', '%') || '%') ESCAPE '\' AS contained
      FROM r a JOIN r b ON a.patient_id = b.patient_id AND a.i <= b.i),
base AS (
  SELECT c1.patient_id, c1.bi AS j, min(c1.ai) AS bi_base FROM c c1
  WHERE NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.patient_id = c1.patient_id
                    AND c2.ai = c1.ai AND c2.bi <= c1.bi AND NOT c2.contained)
  GROUP BY c1.patient_id, c1.bi)
SELECT r.patient_id, r.regimen_start_date, r.regimen_end_date, r.product_name,
       b.regimen_start_date AS base_start, b.regimen_end_date AS base_end,
       b.product_name AS base_name, b.category AS base_category,
       b.sub_category AS base_sub_category,
       dense_rank() OVER (PARTITION BY r.patient_id ORDER BY b.regimen_start_date)
         AS line_of_therapy
FROM base JOIN r ON r.patient_id = base.patient_id AND r.i = base.j
JOIN r b ON b.patient_id = base.patient_id AND b.i = base.bi_base
