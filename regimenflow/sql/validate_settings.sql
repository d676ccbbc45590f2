SELECT DISTINCT * FROM (
  SELECT 'treatments' AS table_name, 'unknown_class' AS kind, upd_name AS value FROM treatments
    WHERE class IS NULL OR class NOT IN ('IO', 'Non-IO', 'PARP', 'Targeted')
  UNION ALL SELECT 'treatments', 'missing_days_sup', upd_name FROM treatments
    WHERE days_sup IS NULL
  UNION ALL SELECT 'treatments', 'repeated_treatment', upper(upd_name) FROM treatments
    GROUP BY upper(upd_name) HAVING count(*) > 1
  UNION ALL SELECT 'treatments', 'comma_in_name', upd_name FROM treatments
    WHERE contains(upd_name, ',')
  UNION ALL SELECT 'drug_codes', 'code_without_treatment', drug FROM drug_codes
    WHERE upper(drug) NOT IN (SELECT upper(upd_name) FROM treatments)
  UNION ALL SELECT 'treatments', 'treatment_without_code', upd_name FROM treatments
    WHERE upper(upd_name) NOT IN (SELECT upper(drug) FROM drug_codes
                                  WHERE vocabulary IN ('NDC', 'HCPCS'))
  UNION ALL SELECT 'drug_codes', 'repeated_code_row', code FROM drug_codes
    GROUP BY drug, vocabulary, code HAVING count(*) > 1
  UNION ALL SELECT 'drug_codes', 'unknown_vocabulary', vocabulary FROM drug_codes
    WHERE vocabulary NOT IN (SELECT vocabulary FROM source_catalog)
  UNION ALL SELECT 'fix_rules', 'repeated_fix_id', CAST(fix_id AS VARCHAR) FROM fix_rules
    GROUP BY fix_id HAVING count(*) > 1
  UNION ALL SELECT 'fix_rules', 'unknown_fix_column', CAST(fix_id AS VARCHAR) FROM fix_rules
    WHERE column_name NOT IN ('line_name', 'category', 'sub_category')
  UNION ALL SELECT 'cohort_settings', 'missing_cohort_element', e FROM (VALUES
    ('Table'), ('Patient_ID'), ('Treatment_Index'), ('Setting_Index'), ('Before_Index'),
    ('After_Index')) v(e) WHERE e NOT IN (SELECT element FROM cohort_settings))
