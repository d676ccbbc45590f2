SELECT DISTINCT upper(drug) AS drug, vocabulary, code FROM drug_codes
