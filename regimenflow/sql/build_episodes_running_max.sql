WITH iv AS (SELECT DISTINCT patient_id, upd_name, category, sub_category, startdate, enddate,
                   grace_period FROM @restrict_to_cohort@),
f AS (
  SELECT *,
         max(enddate) OVER (PARTITION BY patient_id, upd_name, category, sub_category
                            ORDER BY startdate, enddate NULLS LAST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end,
         row_number() OVER (PARTITION BY patient_id, upd_name, category, sub_category
                            ORDER BY startdate, enddate NULLS LAST) AS rn
  FROM iv),
n AS (
  SELECT *,
         sum(CASE WHEN rn = 1 OR coalesce(startdate - latest_end > grace_period, false)
                  THEN 1 ELSE 0 END)
           OVER (PARTITION BY patient_id, upd_name, category, sub_category
                 ORDER BY startdate, enddate NULLS LAST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_num
  FROM f)
SELECT patient_id, upd_name AS drug_name, category, sub_category, episode_num,
       min(startdate) AS episode_start_date, max(enddate) AS episode_end_date
FROM n GROUP BY patient_id, upd_name, category, sub_category, episode_num
