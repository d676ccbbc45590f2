-- A rule list with a wildcard holds a single item here, compared with LIKE.
WITH v AS (
  SELECT c.line_id, r.fix_id, c.patient_id,
         list_sort(list_transform(string_split(CASE r.column_name
             WHEN 'line_name' THEN c.line_name WHEN 'category' THEN c.category
             ELSE c.sub_category END, ','), lambda x: trim(x))) AS items,
         list_sort(list_transform(string_split(r.preceding_regimen, ','), lambda x: trim(x))) AS a,
         list_sort(list_transform(string_split(r.regimen_fix, ','), lambda x: trim(x))) AS b
  FROM chart_lines c CROSS JOIN fix_rules r)
SELECT line_id, CAST(fix_id AS INTEGER) AS fix_id, patient_id,
       coalesce(
         CASE WHEN len(a) = 1 AND (a[1] LIKE '%\_%' ESCAPE '\' OR a[1] LIKE '%\%%' ESCAPE '\')
              THEN len(items) = 1 AND items[1] LIKE a[1] ELSE items = a END
         OR CASE WHEN len(b) = 1 AND (b[1] LIKE '%\_%' ESCAPE '\' OR b[1] LIKE '%\%%' ESCAPE '\')
              THEN len(items) = 1 AND items[1] LIKE b[1] ELSE items = b END, false) AS matched
FROM v
