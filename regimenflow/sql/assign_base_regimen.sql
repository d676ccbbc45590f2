SELECT patient_id, regimen_start_date, regimen_end_date, product_name, base_start, base_end,
       base_name, base_category, base_sub_category
FROM @_based_regimens@
