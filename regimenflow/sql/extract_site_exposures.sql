WITH names AS (
  SELECT drug, vocabulary, code FROM drug_codes UNION SELECT drug, vocabulary, code FROM drug_aliases
  UNION SELECT upd_name, 'NAME', upd_name FROM treatments),
rules AS (SELECT DISTINCT n.vocabulary, n.code, t.* FROM names n
          JOIN @_treatment_attributes@ t ON upper(t.upd_name) = upper(n.drug)),
claims AS (
  SELECT site_code || '-' || member_no AS patient_id, start_date AS startdate, k.vocabulary,
         CASE k.vocabulary WHEN 'HCPCS' THEN start_date ELSE end_date END AS enddate,
         CASE k.vocabulary WHEN 'NDC' THEN ndc_code WHEN 'HCPCS' THEN hcpcs_code ELSE drug_text END AS value
  FROM site_claims, (VALUES ('NDC'), ('HCPCS'), ('DESCRIPTION')) k(vocabulary))
SELECT DISTINCT c.patient_id, r.upd_name, c.value AS matched_value, c.startdate, c.enddate,
       r.grace_period, r.category, r.sub_category
FROM claims c JOIN rules r
  ON (r.vocabulary = c.vocabulary AND c.vocabulary <> 'DESCRIPTION'
      AND regexp_full_match(c.value, replace(replace(replace(r.code, '.', '\.'), '_', '.'), '%', '.*'), 's'))
  OR (c.vocabulary = 'DESCRIPTION' AND r.vocabulary = 'DESCRIPTION' AND lower(c.value) LIKE lower(r.code))
  OR (c.vocabulary = 'DESCRIPTION' AND r.vocabulary = 'NAME' AND contains(lower(c.value), lower(r.code)))
WHERE c.startdate IS NOT NULL AND (c.enddate IS NULL OR c.enddate >= c.startdate)
