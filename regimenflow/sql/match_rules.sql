SELECT DISTINCT c.table_name, t.upd_name, p.code, p.vocabulary, c.col_name,
       c.end_col = 'N' AS point, t.grace_period, t.category, t.sub_category
FROM @drug_name_patterns@ p
JOIN @_treatment_attributes@ t ON p.drug = upper(t.upd_name)
JOIN source_catalog c ON c.vocabulary = p.vocabulary
