SELECT * FROM @combine_regimens@ WHERE regimen_end_date - regimen_start_date >= 8
