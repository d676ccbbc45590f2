WITH g AS (
  SELECT upd_name, grace_period,
         startdate - lag(enddate) OVER (PARTITION BY patient_id, upd_name, category, sub_category
                                        ORDER BY startdate, enddate NULLS LAST) AS gap
  FROM (SELECT DISTINCT patient_id, upd_name, category, sub_category, startdate, enddate,
               grace_period FROM @restrict_to_cohort@))
SELECT upd_name,
       CASE WHEN gap <= 0 THEN '<=0' WHEN gap <= 14 THEN '1-14' WHEN gap <= 30 THEN '15-30'
            WHEN gap <= 60 THEN '31-60' WHEN gap <= 90 THEN '61-90'
            WHEN gap <= 180 THEN '91-180' ELSE '>180' END AS bucket,
       count(*) AS n_gaps, count(*) FILTER (WHERE gap > grace_period) AS n_beyond_grace
FROM g WHERE gap IS NOT NULL GROUP BY 1, 2
