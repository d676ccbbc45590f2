SELECT *,
       lag(startdate) OVER s AS prev_start, lead(startdate) OVER s AS next_start,
       lag(enddate) OVER e AS prev_end, lead(enddate) OVER e AS next_end
FROM (SELECT DISTINCT patient_id, upd_name, category, sub_category, startdate, enddate,
             grace_period FROM @restrict_to_cohort@)
WINDOW s AS (PARTITION BY patient_id, upd_name, category, sub_category
             ORDER BY startdate, enddate NULLS LAST),
       e AS (PARTITION BY patient_id, upd_name, category, sub_category
             ORDER BY enddate NULLS LAST, startdate)
