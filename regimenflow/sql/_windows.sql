SELECT (SELECT CAST(input AS INTEGER) FROM cohort_settings WHERE element = 'Before_Index')
         AS before_days,
       (SELECT CAST(input AS INTEGER) FROM cohort_settings WHERE element = 'After_Index')
         AS after_days
