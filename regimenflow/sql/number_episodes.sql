SELECT patient_id, upd_name, category, sub_category, startdate, enddate,
       sum(CAST(starts_episode AS BIGINT)) OVER (
         PARTITION BY patient_id, upd_name, category, sub_category
         ORDER BY startdate, enddate NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_num
FROM @episode_boundaries@
