SELECT DISTINCT upper(drug) AS drug, vocabulary, code FROM drug_codes
UNION
SELECT upper(upd_name), 'DESCRIPTION', '%' || upper(upd_name) || '%' FROM treatments
