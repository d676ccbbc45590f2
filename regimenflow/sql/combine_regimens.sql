SELECT patient_id, seg_start AS regimen_start_date, seg_end AS regimen_end_date,
       string_agg(drug_name, ',' ORDER BY position) AS product_name,
       string_agg(category, ',' ORDER BY position) AS category,
       string_agg(sub_category, ',' ORDER BY position) AS sub_category,
       count(*) AS lvl
FROM @active_drugs@
GROUP BY patient_id, seg_start, seg_end
